"""Resolving records to places: golden-copy lookup and the ten-tier place match.

Golden lookup joins a record to earlier resolutions on its address and either of
the golden row's two names.  The OR is removed by listing each golden row once
per distinct name, so the join is a plain left equi-join on five keys and a
record still meets each golden row at most once.

The tier match tries ten field subsets in order and keeps the first tier whose
best candidate is an establishment.  Places are numbered from best to worst and keys
are digests, so only short rows of numbers meet.  The directory is reduced to one gate
row per key first, so choosing each record's tier never expands candidates; only
the keys that won are ranked and joined in.  Candidate ranks come from a global
sort (range partitioning on key and place number), so a chain name
listed thousands of times never lands in one task.  Records are matched per
distinct match profile, so repeated deliveries cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.functions.keys import search_string
from merchlink.functions.parsing import has_type, parse_search_json
from merchlink.functions.text import key_field, zip5_of
from merchlink.operators.blocking import global_positions, sort_by_block
from merchlink.plans.common import write_and_read_parquet

NOT_FOUND = "Record not found in Universe"
MISMATCH_COMMENT = "Google Place Mismatch"
LOOKUP_COMMENT = "No Missing Field"
LOOKUP_CONFIDENCE = "Matched from Lookup"
ESTABLISHMENT = "establishment"


@dataclass(frozen=True)
class Tier:
    """One match tier: the fields that must be equal, and the confidence it earns.
    ``original_name`` uses the record's original name instead of its standardized one."""

    tier: int
    fields: tuple[str, ...]
    confidence: int
    original_name: bool = False

    def label(self) -> str:
        return f"{self.confidence}% Confidence"


# The ten default tiers in the order they are tried.  Tier 9 scores 95 but runs
# after tier 8: the order, not the confidence, decides.
DEFAULT_TIERS = (
    Tier(1, ("name", "street", "city", "state", "zip5", "zip4", "country"), 95),
    Tier(2, ("name", "city", "state", "zip5", "zip4", "country"), 90),
    Tier(3, ("name", "city", "state", "country"), 90),
    Tier(4, ("name", "state", "zip5", "zip4", "country"), 90),
    Tier(5, ("name", "street", "city", "state"), 85),
    Tier(6, ("name", "state", "country"), 75),
    Tier(7, ("name", "street", "state", "country"), 75),
    Tier(8, ("name", "country"), 70),
    Tier(9, ("name", "street", "city", "state", "zip5", "zip4", "country"), 95, original_name=True),
    Tier(10, ("name",), 60),
)

MATCH_FIELDS = ("name", "orig_name", "street", "city", "state", "zip5", "zip4", "country")


def confidence_label(tiers: Sequence[Tier]) -> Column:
    label = None
    for t in tiers:
        label = F.when(F.col("tier") == t.tier, F.lit(t.label())) if label is None else label.when(F.col("tier") == t.tier, F.lit(t.label()))
    return label


# ------------------------------------------------------------------ match fields


def record_match_fields(records: DataFrame, name="name", street="addr1", city="city", state="state", zip_="zip",
                        country="country", orig_name: str | None = None, zip4: str | None = None) -> DataFrame:
    """Add the match fields m_* (NULL as '', trimmed, upper-cased; zip5 the first five characters)."""
    return records.withColumns(
        {
            "m_name": key_field(name),
            "m_orig_name": key_field(orig_name or name),
            "m_street": key_field(street),
            "m_city": key_field(city),
            "m_state": key_field(state),
            "m_zip5": zip5_of(key_field(zip_)),
            "m_zip4": key_field(zip4) if zip4 else F.lit(""),
            "m_country": key_field(country),
        }
    )


def place_match_fields(places: DataFrame) -> DataFrame:
    """Directory places with their match fields (NULL as '', trimmed, upper-cased)."""
    return places.select(
        "entity_id",
        "place_id",
        "place_name",
        "place_address",
        "types",
        "prominence",
        key_field("place_name").alias("name"),
        key_field("place_name").alias("orig_name"),
        key_field("addr_line1").alias("street"),
        key_field("city").alias("city"),
        key_field("state").alias("state"),
        key_field("zip5").alias("zip5"),
        key_field("zip4").alias("zip4"),
        key_field("country").alias("country"),
    )


# ------------------------------------------------------------------ golden lookup


GOLDEN_KEY = ("addr_line1", "city", "state", "zip5")


def golden_names(golden: DataFrame) -> DataFrame:
    """Resolved golden rows, once per distinct non-empty name (bus_name or place_name),
    with the key fields in key form as g_*."""
    g = golden.where(F.col("entity_id").isNotNull()).withColumns(
        {
            "g_addr": key_field("addr_line1"),
            "g_city": key_field("city"),
            "g_state": key_field("state"),
            "g_zip5": key_field("zip5"),
            "_names": F.array_distinct(F.array(key_field("bus_name"), key_field("place_name"))),
        }
    )
    return g.withColumn("g_name", F.explode("_names")).where(F.col("g_name") != "").drop("_names")


def golden_lookup(records: DataFrame, golden: DataFrame, golden_cols: Sequence[str]) -> DataFrame:
    """Left join records (with m_* fields) to resolved golden rows on street, city, state,
    zip5 and a name equal to either golden name.  Misses keep NULL golden columns."""
    g = golden_names(golden).select(
        F.col("g_addr").alias("m_street"),
        F.col("g_city").alias("m_city"),
        F.col("g_state").alias("m_state"),
        F.col("g_zip5").alias("m_zip5"),
        F.col("g_name").alias("m_name"),
        *[F.col(c).alias(f"g_{c}") for c in golden_cols],
    )
    keys = ["m_street", "m_city", "m_state", "m_zip5", "m_name"]
    return records.join(g, keys, "left")


def golden_hit_keys(golden: DataFrame) -> DataFrame:
    """The distinct (street, city, state, zip5, name) keys that resolve through the golden copy.

    Their size is underestimated, so merge joins are asked for: the keys of a large copy must not be sent to every task."""
    return (
        golden_names(golden)
        .select(
            F.col("g_addr").alias("m_street"),
            F.col("g_city").alias("m_city"),
            F.col("g_state").alias("m_state"),
            F.col("g_zip5").alias("m_zip5"),
            F.col("g_name").alias("m_name"),
        )
        .distinct()
        .withColumn("golden_hit", F.lit(True))
        .hint("merge")
    )


# ------------------------------------------------------------------ directory tiers


PLACE_COLUMNS = ("entity_id", "place_id", "place_name", "place_address")
# Candidates of a key from best to worst; the columns after the place id only settle repeated rows.
PLACE_ORDER = ("_neg_prom", "place_id", "entity_id", "place_name", "place_address", "is_est")
KEY = ("key_a", "key_b")
PROFILE = ("profile_a", "profile_b")


def digest(values: Sequence[Column], names: Sequence[str]) -> list[Column]:
    """Two numbers of 96 bits together that stand for ``values`` in joins and groupings."""
    return [F.xxhash64(*values).alias(names[0]), F.hash(*values).alias(names[1])]


def _tier_key(fields: Sequence[str], columns: Sequence[Column]) -> list[Column]:
    return digest([F.lit(" ".join(fields)), *columns], KEY)


def numbered_places(places: DataFrame) -> DataFrame:
    """Directory places with a name, written in candidate order: of two places the better has the smaller ``place_no``."""
    ordered = place_match_fields(places).where(F.col("name") != "").select(
        *PLACE_COLUMNS, *[f for f in MATCH_FIELDS if f != "orig_name"],
        has_type(F.col("types"), ESTABLISHMENT).alias("is_est"),
        F.coalesce(-F.col("prominence").cast("bigint"), F.lit(1 << 40)).alias("_neg_prom"),
    )
    laid = sort_by_block(ordered, PLACE_ORDER[1:], PLACE_ORDER[0])
    return write_and_read_parquet(laid.drop("_neg_prom").withColumn("place_no", F.monotonically_increasing_id()), "numbered_places")


def tier_places(numbered: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """Every place under the key of each set of fields that a tier compares: the key, ``place_no`` and ``is_est``."""
    keys = F.array(*[F.struct(*_tier_key(fields, [F.col(f) for f in fields])) for fields in dict.fromkeys(t.fields for t in tiers)])
    return numbered.select("place_no", "is_est", F.explode(keys).alias("_k")).select("_k.*", "place_no", "is_est")


def tier_gates(keyed: DataFrame) -> DataFrame:
    """One row per key whose best candidate is an establishment: its ``best`` place number and ``n_candidates``.
    The grouping combines before the shuffle, so no key is too frequent."""
    # The lowest bit tells whether the place is an establishment, so one smallest number settles both.
    place = F.col("place_no") * 2 + F.when(F.col("is_est"), 0).otherwise(1)
    best = keyed.groupBy(*KEY).agg(F.min(place).alias("_best"), F.count(F.lit(1)).alias("n_candidates"))
    return best.where(F.col("_best") % 2 == 0).select(*KEY, F.shiftright("_best", 1).alias("best"), "n_candidates")


def rank_places(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The candidates (``place_no``) of the ``wanted`` keys, ranked 1..n by prominence descending, then place id."""
    kept = keyed.select(*KEY, "place_no").join(wanted.select(*KEY).distinct().hint("merge"), [*KEY], "left_semi")
    ranked = global_positions(kept.withColumn("_all", F.lit(0)), [*KEY, "place_no"], group_col="_all", pos_col="_pos")
    first = ranked.groupBy(*KEY).agg(F.min("_pos").alias("_first"))
    return ranked.join(first.hint("merge"), [*KEY]).select(*KEY, (F.col("_pos") - F.col("_first") + 1).cast("int").alias("rank"), "place_no")


def with_profile(records: DataFrame) -> DataFrame:
    """Add the digest of a record's match profile (its m_* fields)."""
    return records.select("*", *digest([F.col(f"m_{f}") for f in MATCH_FIELDS], PROFILE))


def choose_tiers(records: DataFrame, gates: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """The first accepted tier per match profile, with its key, best place and candidate count.
    Profiles without an accepted tier are absent.

    Sizes after ``explode`` are underestimated, so merge joins are asked for: the gates of a large
    directory must not be sent to every task."""
    profiles = records.select(*[f"m_{f}" for f in MATCH_FIELDS]).distinct()
    tried = []
    for i, t in enumerate(tiers):
        name = F.col("m_orig_name" if t.original_name else "m_name")
        usable = name != ""
        if any(e.fields == t.fields and e.original_name != t.original_name for e in tiers[:i]):
            usable &= F.col("m_orig_name") != F.col("m_name")  # else an earlier tier has tried this key
        tried.append(F.when(usable, F.struct(F.lit(t.tier).alias("tier"), *_tier_key(t.fields, _tier_cols(t)))))
    tried = with_profile(profiles).select(*PROFILE, F.explode(F.array_compact(F.array(*tried))).alias("_t")).select(*PROFILE, "_t.*")
    found = tried.join(gates.hint("merge"), [*KEY])
    return found.groupBy(*PROFILE).agg(*[F.min_by(c, "tier").alias(c) for c in (*KEY, "best", "n_candidates")], F.min("tier").alias("tier"))


def with_confidence(matched: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    return matched.withColumn("confidence", F.coalesce(confidence_label(tiers), F.lit(NOT_FOUND)))


def tiered_match(records: DataFrame, places: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """Records (with m_* fields) matched to directory places tier by tier.

    Each record gets the winning tier's candidates as rows (tier, rank, entity_id,
    place_id, place_name, place_address, confidence), or one row with NULL place
    fields and the not-found confidence.
    """
    numbered = numbered_places(places)
    keyed = tier_places(numbered, tiers)
    chosen = write_and_read_parquet(choose_tiers(records, tier_gates(keyed), tiers).select(*PROFILE, *KEY, "tier"), "chosen_tiers")
    ranked = rank_places(keyed, chosen).join(numbered.select("place_no", *PLACE_COLUMNS).hint("merge"), "place_no").drop("place_no")
    # Records without a tier look for their profile instead of a key, which spreads them over the tasks.
    own = with_profile(records).join(chosen.hint("merge"), [*PROFILE], "left").withColumns({k: F.coalesce(k, p) for k, p in zip(KEY, PROFILE)})
    return with_confidence(own.join(ranked.hint("merge"), [*KEY], "left"), tiers).drop(*KEY, *PROFILE)


def first_by(columns: Sequence[str]) -> Column:
    """An ordering key over ``columns``, ascending with NULLs last."""
    return F.struct(*[c for i, name in enumerate(columns) for c in (F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"v{i}"))])


def tiered_match_compact(records: DataFrame, places: DataFrame, order: Sequence[str], tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """As ``tiered_match``, with each set of candidates listed once.

    Every record gets its best place.  Of all records that win through the same tier and
    key only the first by ``order`` also gets the other candidates, so the result grows with
    records plus places, even if thousands of records name a chain of thousands of places.
    """
    kept = [c for c in records.columns if c not in {f"m_{f}" for f in MATCH_FIELDS}]
    numbered = numbered_places(places)
    keyed = tier_places(numbered, tiers)
    listed = numbered.select("place_no", *PLACE_COLUMNS)
    chosen = choose_tiers(records, tier_gates(keyed), tiers).join(listed.withColumnRenamed("place_no", "best").hint("merge"), "best").drop("best")
    best = with_profile(records).select(*kept, *PROFILE).join(chosen.hint("merge"), [*PROFILE], "left").drop(*PROFILE)
    best = write_and_read_parquet(best, "best_places")
    several = best.where("n_candidates > 1")
    firsts = several.groupBy("tier", *KEY).agg(F.min_by(F.struct(*kept), first_by(order)).alias("_r"))
    others = rank_places(keyed, several).where("rank > 1").join(listed.hint("merge"), "place_no")
    others = firsts.join(others.hint("merge"), [*KEY]).select("_r.*", "tier", "rank", *PLACE_COLUMNS)
    best = best.select(*kept, "tier", F.when(F.col("tier").isNotNull(), 1).alias("rank"), *PLACE_COLUMNS)
    return with_confidence(best.unionByName(others), tiers)


def tier_per_record(records: DataFrame, places: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """Records (with m_* fields) with the accepted tier and its candidate count, without
    expanding candidates."""
    chosen = choose_tiers(records, tier_gates(tier_places(numbered_places(places), tiers)), tiers)
    out = with_profile(records).join(chosen.drop(*KEY, "best").hint("merge"), [*PROFILE], "left").drop(*PROFILE)
    return out.withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)))


# ------------------------------------------------------------------ stored searches


def search_keys(records: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """One row per record (with m_* fields) and tier: the place-search string of that tier."""
    per_tier = F.array(
        *[F.struct(F.lit(t.tier).alias("tier"), search_string(_tier_cols(t)).alias("search_key")) for t in tiers]
    )
    return records.select(*records.columns, F.explode(per_tier).alias("_t")).select(*records.columns, "_t.tier", "_t.search_key")


def _tier_cols(t: Tier) -> list[Column]:
    return [F.col("m_orig_name" if (f == "name" and t.original_name) else f"m_{f}") for f in t.fields]


def current_search_answers(results: DataFrame) -> DataFrame:
    """Per search key the latest answer that parses (ties: greatest response text):
    its ordered results, status and whether its first result is an establishment."""
    parsed = results.select("search_key", "fetched_at", "response_json", parse_search_json("response_json").alias("_p")).where(
        "_p.parsed"
    )
    latest = parsed.groupBy("search_key").agg(
        F.max_by(F.struct("_p.results", "_p.status"), F.struct("fetched_at", "response_json")).alias("_a")
    )
    first_types = F.try_element_at(F.col("_a.results"), F.lit(1))["types"]
    return latest.select(
        "search_key",
        F.col("_a.results").alias("results"),
        F.col("_a.status").alias("status"),
        has_type(first_types, ESTABLISHMENT).alias("accepted"),
    )


def rank_candidates(answers: DataFrame) -> DataFrame:
    """All results of accepted answers, ranked 1..n in answer order."""
    return answers.where("accepted").select("search_key", F.posexplode("results").alias("_i", "_r")).select(
        "search_key",
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_r.id").try_cast("bigint").alias("entity_id"),
        F.col("_r.place_id").alias("place_id"),
        F.col("_r.name").alias("name"),
        F.col("_r.formatted_address").alias("formatted_address"),
    )


def search_digests(profiles: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """The searches of match profiles (as from ``with_profile``): profile, tier and the digest of the search string.

    A search by the original name is left out where an earlier tier asks the same."""
    tried = []
    for i, t in enumerate(tiers):
        search = F.struct(F.lit(t.tier).alias("tier"), *digest([search_string(_tier_cols(t))], KEY))
        if any(e.fields == t.fields and e.original_name != t.original_name for e in tiers[:i]):
            search = F.when(F.col("m_orig_name") != F.col("m_name"), search)
        tried.append(search)
    return profiles.select(*PROFILE, F.explode(F.array_compact(F.array(*tried))).alias("_t")).select(*PROFILE, "_t.*")


def tiered_match_stored(records: DataFrame, results: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS) -> DataFrame:
    """Records (with m_* fields) matched through stored search answers with the same gate
    and tier order: rows (tier, rank, entity_id, place_id, confidence) or one not-found row.

    Searches and answers meet by digest: ten search strings for each profile would be many times the records."""
    answers = current_search_answers(results)
    tried = search_digests(with_profile(records.select(*[f"m_{f}" for f in MATCH_FIELDS]).distinct()), tiers)
    accepted = answers.where("accepted").select(*digest([F.col("search_key")], KEY))
    found = tried.join(accepted.hint("merge"), [*KEY])
    chosen = found.groupBy(*PROFILE).agg(*[F.min_by(c, "tier").alias(c) for c in KEY], F.min("tier").alias("tier"))
    ranked = rank_candidates(answers).select("*", *digest([F.col("search_key")], KEY))
    emitted = chosen.join(ranked.hint("merge"), [*KEY]).drop(*KEY)
    out = with_profile(records).join(emitted.hint("merge"), [*PROFILE], "left").drop(*PROFILE)
    return with_confidence(out, tiers)
