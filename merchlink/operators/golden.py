"""Golden records: one survivor per entity, and address components from place details.

The survivor of an entity is chosen with a grouped ``min_by`` over an explicit
ordering key, which aggregates map-side: no window has to hold an entity's rows,
and the choice is deterministic (lowest rank, highest confidence, then surrogate
key and place id, NULLs last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.functions.text import confidence_pct


def survivor_order(tie_breakers=()) -> Column:
    """The ordering key of golden rows: smaller is preferred.  ``tie_breakers`` (the
    remaining columns, ascending, NULLs last) make the choice among otherwise equal
    rows deterministic."""
    pct = confidence_pct("confidence")
    extra = []
    for i, c in enumerate(tie_breakers):
        extra += [F.col(c).isNull().alias(f"_t{i}0"), F.col(c).alias(f"_t{i}")]
    return F.struct(
        F.col("rank").isNull().alias("_r0"),
        F.col("rank").alias("_r"),
        pct.isNull().alias("_c0"),
        (-pct).alias("_c"),
        F.col("surr_key").isNull().alias("_s0"),
        F.col("surr_key").alias("_s"),
        F.col("place_id").isNull().alias("_p0"),
        F.col("place_id").alias("_p"),
        *extra,
    )


RANKING = ("rank", "confidence", "surr_key", "place_id")


def _tie_breakers(cols, entity_col):
    return [c for c in cols if c not in RANKING and c != entity_col]


def one_per_entity(golden: DataFrame, entity_col: str = "entity_id") -> DataFrame:
    """Exactly one row per non-NULL entity id (rows with NULL ids are dropped)."""
    cols = golden.columns
    best = (
        golden.where(F.col(entity_col).isNotNull())
        .groupBy(entity_col)
        .agg(F.min_by(F.struct(*cols), survivor_order(_tie_breakers(cols, entity_col))).alias("_g"))
    )
    return best.select(*[F.col(f"_g.{c}").alias(c) for c in cols])


def dedup_by_entity(golden: DataFrame, entity_col: str = "entity_id") -> DataFrame:
    """One row per entity id plus every unresolved row, repeats included (UNION ALL)."""
    return one_per_entity(golden, entity_col).unionByName(golden.where(F.col(entity_col).isNull()))


# Where each address component goes: the first rule whose text occurs in any of the
# component's types wins.  Matching is by substring, so 'sublocality' counts as a
# locality and 'postal_code_suffix' as a postal code.
COMPONENT_RULES = (
    ("locality", "city"),
    ("administrative_area_level_1", "state"),
    ("country", "country"),
    ("postal_code", "zip"),
    ("neighborhood", "addr2"),
    ("administrative_area_level_2", "drop"),
)


def component_slot(comp: Column) -> Column:
    slot = None
    for text, target in COMPONENT_RULES:
        hit = F.exists(F.coalesce(comp["types"], F.array().cast("array<string>")), lambda t: F.contains(t, F.lit(text)))
        slot = F.when(hit, F.lit(target)) if slot is None else slot.when(hit, F.lit(target))
    return slot.otherwise(F.lit("addr1"))


def pivot_components(components: Column, sep: str = " ") -> dict[str, Column]:
    """The six address columns from an ordered component array (NULL array: all '')."""
    tagged = F.transform(components, lambda c: F.struct(component_slot(c).alias("slot"), c["long_name"].alias("v")))

    def values(slot: str) -> Column:
        return F.transform(F.filter(tagged, lambda x: x["slot"] == slot), lambda x: F.coalesce(x["v"], F.lit("")))

    def last(slot: str) -> Column:
        return F.coalesce(F.try_element_at(values(slot), F.lit(-1)), F.lit(""))

    return {
        "san_addr1": F.coalesce(F.array_join(values("addr1"), sep), F.lit("")),
        "san_addr2": last("addr2"),
        "san_city": last("city"),
        "san_state": last("state"),
        "san_country": last("country"),
        "san_zip": F.coalesce(F.substring(F.array_join(values("zip"), ""), 1, 5), F.lit("")),
    }
