"""Candidate generation jobs: blocking keys, sort positions, sorted-neighbourhood pairs
and the reports used to tune keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlink.functions.text import vendor_of
from merchlink.operators.blocking import (
    block_profile,
    blocking_keys,
    global_positions,
    neighbourhood_pairs,
    sort_by_block,
    tasks_for,
    unordered_pairs,
)
from merchlink.plans.common import (
    DEFAULT_PASSES,
    NAME_CITY_PASS,
    RECORD_ID,
    merchant_records,
    unique_merchant_records,
    write_and_read_parquet,
)
from merchlink.session import ensure_checkpoint_dir, new_output_dir

ORDER = ["block_key", *RECORD_ID]


def _key_columns(passes) -> list[str]:
    return sorted({c for p in passes for c, _ in p.parts})


def keyed_records(spark: SparkSession, data_dir: str, passes=DEFAULT_PASSES, extra=("rec_id",)) -> DataFrame:
    """Unique merchant records with one blocking key per pass."""
    cols = [*extra, *_key_columns(passes)]
    recs = unique_merchant_records(spark, data_dir, cols)
    return blocking_keys(recs, passes, keep=[*RECORD_ID, *extra])


def positioned_records(spark: SparkSession, data_dir: str, passes=DEFAULT_PASSES, extra=("rec_id",)) -> DataFrame:
    return global_positions(keyed_records(spark, data_dir, passes, extra), ORDER)


def pair_tasks(spark: SparkSession, data_dir: str, passes=DEFAULT_PASSES) -> int:
    """How many tasks should share the passes' candidate pairs: each record meets ``window - 1`` others in each pass."""
    return tasks_for(spark, merchant_records(spark, data_dir).count() * sum(p.window - 1 for p in passes))


def candidate_pairs(spark: SparkSession, data_dir: str, passes=DEFAULT_PASSES, extra=("rec_id",), keys: bool = False) -> DataFrame:
    """All passes' sorted-neighbourhood pairs, concatenated (a pair found twice appears twice); with ``keys`` also their blocking keys."""
    pos = positioned_records(spark, data_dir, passes, extra)
    carry = [*RECORD_ID, *extra, *(["block_key"] if keys else [])]
    return neighbourhood_pairs(pos, {p.pass_no: p.window for p in passes}, carry, num_tasks=pair_tasks(spark, data_dir, passes))


def blocking_keys_per_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique record's blocking key for each default pass."""
    return keyed_records(spark, data_dir).select("pass_no", "source_file", "line_no", "rec_id", "block_key")


def global_block_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unique record's 1-based position in (key, file, line) order per pass."""
    return positioned_records(spark, data_dir, extra=()).select("pass_no", "source_file", "line_no", "block_key", "pos")


def sorted_neighbourhood_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass (name 6 + city 3, window 4): each record with its 3 predecessors."""
    pairs = candidate_pairs(spark, data_dir, passes=(NAME_CITY_PASS,), extra=(), keys=True)
    return pairs.select(
        "left_source_file",
        "left_line_no",
        "right_source_file",
        "right_line_no",
        F.col("left_block_key").alias("left_key"),
        F.col("right_block_key").alias("right_key"),
    )


def index_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both default passes' pairs, written as a Parquet folder and read back."""
    pairs = candidate_pairs(spark, data_dir).select(
        "pass_no",
        "left_source_file",
        "left_line_no",
        "left_rec_id",
        "right_source_file",
        "right_line_no",
        "right_rec_id",
    )
    return write_and_read_parquet(pairs, "candidate_pairs")


def multipass_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unordered pair of the default passes once, with how many passes found it."""
    return unordered_pairs(candidate_pairs(spark, data_dir, extra=()), list(RECORD_ID), num_tasks=pair_tasks(spark, data_dir))


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and first sorted position of every block per pass."""
    return block_profile(keyed_records(spark, data_dir, extra=()))


def sort_records_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records once per pass in (pass, key, file, line) order, written sorted."""
    keyed = keyed_records(spark, data_dir, extra=("rec_id", "name"))
    ensure_checkpoint_dir(spark)
    laid = sort_by_block(keyed, ORDER).select("pass_no", "block_key", "source_file", "line_no", "rec_id", "name").checkpoint()
    laid.write.parquet(new_output_dir(spark, "records_by_block"))
    return laid  # in order, partition by partition; files read back come in any order


def _block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_records(spark, data_dir, extra=()).groupBy("pass_no", "block_key").agg(
        F.count(F.lit(1)).alias("n_records")
    )


def hot_block_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` largest blocks per pass with their share of the pass's records."""
    sizes = _block_sizes(spark, data_dir)
    ranked = Window.partitionBy("pass_no").orderBy(F.desc("n_records"), "block_key")
    totals = sizes.groupBy("pass_no").agg(F.sum("n_records").alias("_total"))
    tops = sizes.withColumn("block_rank", F.row_number().over(ranked).cast("int")).where(F.col("block_rank") <= top)
    return tops.join(F.broadcast(totals), "pass_no").select(
        "pass_no", "block_rank", "block_key", "n_records", (F.col("n_records") / F.col("_total")).alias("share")
    )


def pair_count_per_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pass: records, pairs, and pairs whose unordered record pair the other pass also finds."""
    pairs = candidate_pairs(spark, data_dir, extra=())
    left = F.struct(*[F.col(f"left_{c}").alias(c) for c in RECORD_ID])
    right = F.struct(*[F.col(f"right_{c}").alias(c) for c in RECORD_ID])
    norm = pairs.select("pass_no", F.least(left, right).alias("_a"), F.greatest(left, right).alias("_b"))
    passes = norm.groupBy("_a", "_b").agg(F.collect_set("pass_no").alias("_passes"))
    shared = (
        passes.where(F.size("_passes") > 1)
        .select(F.explode("_passes").alias("pass_no"))
        .groupBy("pass_no")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    n_pairs = pairs.groupBy("pass_no").agg(F.count(F.lit(1)).alias("n_pairs"))
    n_records = keyed_records(spark, data_dir, extra=()).groupBy("pass_no").agg(F.count(F.lit(1)).alias("n_records"))
    return (
        n_records.join(n_pairs, "pass_no", "left")
        .join(shared, "pass_no", "left")
        .select(
            "pass_no",
            "n_records",
            F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
            F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared"),
        )
    )


def approx_distinct_blocking_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per pass and vendor, over every delivered row."""
    keyed = blocking_keys(
        merchant_records(spark, data_dir).select("source_file", "name", "city", "zip", "addr1"),
        DEFAULT_PASSES,
        keep=["source_file"],
    )
    return keyed.groupBy("pass_no", vendor_of("source_file").alias("vendor")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("block_key", rsd).cast("bigint").alias("approx_keys")
    )


def approx_block_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Block count, largest block and approximate median, 90th and 99th percentile sizes per pass."""
    q = F.percentile_approx("n_records", [0.5, 0.9, 0.99], accuracy)
    return (
        _block_sizes(spark, data_dir)
        .groupBy("pass_no")
        .agg(
            F.count(F.lit(1)).alias("n_blocks"),
            F.max("n_records").alias("max_size"),
            q.alias("_q"),
        )
        .select(
            "pass_no",
            "n_blocks",
            F.col("max_size").cast("bigint").alias("max_size"),
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )
