"""Pair-scoring jobs over the sorted-neighbourhood candidates of merchant records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlink.functions import similarity as sim
from merchlink.functions.text import key_field, zip5_of
from merchlink.operators.blocking import blocking_keys, count_groups, global_positions, neighbourhood_pairs, smaller_first
from merchlink.operators.matching import match_probabilities, outcome
from merchlink.operators.pair_pruning import prune_pairs, shared_weight, with_telling_words
from merchlink.operators.scoring import Comparison, compare_pairs, score_by_names
from merchlink.operators.text_search import words
from merchlink.plans.blocking import ORDER, candidate_pairs, pair_tasks
from merchlink.plans.common import DEFAULT_PASSES, NAME_CITY_PASS, RECORD_ID, unique_merchant_records, write_and_read_parquet
from merchlink.session import ensure_checkpoint_dir

PAIR_KEYS = ["left_source_file", "left_line_no", "right_source_file", "right_line_no"]


def name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-pass (name 6 + city 3, window 4) candidate pairs with both names."""
    return candidate_pairs(spark, data_dir, passes=(NAME_CITY_PASS,), extra=("name",))


def _score_names(spark: SparkSession, data_dir: str, fn, trim: bool, dtype: str) -> DataFrame:
    pairs = name_pairs(spark, data_dir)
    a, b = F.col("left_name"), F.col("right_name")
    if trim:
        a, b = F.trim(a), F.trim(b)
    return pairs.select(*PAIR_KEYS, a.alias("a"), b.alias("b")).select(
        *PAIR_KEYS, "a", "b", fn(F.col("a"), F.col("b")).cast(dtype).alias("score")
    )


def score_levenshtein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (trimmed) by edit distance over the longer length; 0 is identical."""
    return _score_names(spark, data_dir, sim.levenshtein_ratio, True, "double")


def score_damerau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (trimmed) by unrestricted Damerau-Levenshtein edit count."""
    return _score_names(spark, data_dir, sim.damerau, True, "int")


def score_osa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (trimmed) by optimal string alignment distance."""
    return _score_names(spark, data_dir, sim.osa, True, "int")


def score_jaro_winkler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (untrimmed) by standard Jaro-Winkler similarity."""
    return _score_names(spark, data_dir, sim.jaro_winkler_standard, False, "double")


def score_jaro_winkler_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (untrimmed) by the loose Jaro-Winkler variant, which can exceed 1."""
    return _score_names(spark, data_dir, sim.jaro_winkler_loose_score, False, "double")


def score_lcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (untrimmed) by longest common subsequence length."""
    return _score_names(spark, data_dir, sim.lcs, False, "int")


def score_dice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (trimmed) by the single-character Dice coefficient."""
    return _score_names(spark, data_dir, sim.dice_chars, True, "double")


def score_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (trimmed) by cosine similarity of character counts."""
    return _score_names(spark, data_dir, sim.cosine_chars, True, "double")


REQUESTED_MEASURES = ("levenshtein", "DameraULeven", "JAROWINKLER", "longestsub", "DiceCoeff", "CosineSim")


def score_by_measure_name(spark: SparkSession, data_dir: str, names=REQUESTED_MEASURES) -> DataFrame:
    """Name pairs scored by measures chosen by case-insensitive name, with their direction."""
    return score_by_names(name_pairs(spark, data_dir), "left_name", "right_name", names, PAIR_KEYS)


def score_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both passes' pairs scored on name (Levenshtein), street (Dice) and city (cosine)."""
    pairs = candidate_pairs(spark, data_dir, extra=("name", "addr1", "city"))
    comparisons = [
        Comparison("name", "LEVENSHTEIN", "name_score"),
        Comparison("addr1", "DICECOEFF", "addr1_score"),
        Comparison("city", "COSINESIM", "city_score"),
    ]
    trimmed = pairs.withColumns({f"{s}_{c}": F.trim(f"{s}_{c}") for s in ("left", "right") for c in ("name", "addr1", "city")})
    scored = compare_pairs(trimmed, comparisons, keys=["pass_no", *PAIR_KEYS])
    return write_and_read_parquet(scored, "scored_pairs")


def _squeeze(c: Column) -> Column:
    return F.regexp_replace(c, " ", "")


def same_street_ignoring_spaces(a: Column, b: Column) -> Column:
    """The default street rule: equal once all spaces are removed."""
    return _squeeze(a) == _squeeze(b)


def likely_duplicate_pairs(spark: SparkSession, data_dir: str, max_name_dist: float = 0.25,
                           street_rule=same_street_ignoring_spaces) -> DataFrame:
    """Distinct multi-pass pairs with close names (Levenshtein ratio at most
    ``max_name_dist``) whose streets satisfy ``street_rule`` (two key-form columns in,
    a boolean column out)."""
    payload = ("rec_id", "name", "addr1")
    pairs = candidate_pairs(spark, data_dir, extra=payload)
    found = smaller_first(pairs, [*RECORD_ID, *payload])  # compared where they are found, so that only close pairs are moved
    a_name, b_name = key_field("a_name"), key_field("b_name")
    a_st, b_st = key_field("a_addr1"), key_field("b_addr1")
    dist = sim.levenshtein_ratio(a_name, b_name)
    return (
        found.select(
            "a_source_file",
            "a_line_no",
            "b_source_file",
            "b_line_no",
            "a_rec_id",
            "b_rec_id",
            dist.alias("name_dist"),
            street_rule(a_st, b_st).alias("_same_street"),
        )
        .where((F.col("name_dist") <= max_name_dist) & F.col("_same_street"))
        .drop("_same_street")
        .distinct()
    )


PAIR_IDS = ["a_source_file", "a_line_no", "b_source_file", "b_line_no"]
MATCH_FIELDS = ("name", "addr1", "city", "zip", "phone")


def estimate_match_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate pair with the probability that both records are the same business.

    The weight of each field's agreement is learned from all pairs, so no threshold has to be set by hand."""
    ensure_checkpoint_dir(spark)
    pairs = smaller_first(candidate_pairs(spark, data_dir, extra=MATCH_FIELDS), [*RECORD_ID, *MATCH_FIELDS])
    value = lambda side, c: key_field(zip5_of(f"{side}_{c}") if c == "zip" else f"{side}_{c}")
    outcomes = {f"{c}_outcome": outcome(value("a", c), value("b", c)) for c in MATCH_FIELDS}
    # compared where they are found: outcomes are far shorter than the fields
    compared = pairs.select("pass_no", *PAIR_IDS, *[o.alias(name) for name, o in outcomes.items()])
    once = count_groups(compared, num_tasks=pair_tasks(spark, data_dir)).drop("n_passes")
    return match_probabilities(once, {name: F.col(name) for name in outcomes}).select(*PAIR_IDS, *outcomes, "match_probability")


def prune_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate pairs worth scoring: for each record those that share its most telling words."""
    fields = ("name", "addr1", "city", "zip")
    records = unique_merchant_records(spark, data_dir, list(fields))
    all_words = F.flatten(F.array(words("name"), words("addr1"), words("city"), words(zip5_of("zip"))))
    told = with_telling_words(records, all_words, RECORD_ID)
    keyed = blocking_keys(told, DEFAULT_PASSES, keep=[*RECORD_ID, "telling_words"])
    pairs = neighbourhood_pairs(global_positions(keyed, ORDER), {p.pass_no: p.window for p in DEFAULT_PASSES}, carry=[*RECORD_ID, "telling_words"])
    weighed = pairs.withColumn("weight", shared_weight(F.col("left_telling_words"), F.col("right_telling_words")))
    left, right = (F.struct(*[F.col(f"{side}_{c}").alias(c) for c in RECORD_ID]) for side in ("left", "right"))
    once = weighed.groupBy(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).agg(F.max("weight").alias("weight"))
    return prune_pairs(once.select(*[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ab" for c in RECORD_ID], "weight"), RECORD_ID)
