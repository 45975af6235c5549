"""Golden-copy jobs: deduplication, resolved/unresolved split and component pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlink.functions.parsing import parse_details_json
from merchlink.operators.golden import dedup_by_entity, one_per_entity, pivot_components
from merchlink.operators.quality import split_resolved
from merchlink.plans.resolve import current_place_details
from merchlink.session import new_output_dir
from merchlink.sources.delimited import read_delimited, write_delimited
from merchlink.sources.tables import read_table

SAN_COLUMNS = ("san_addr1", "san_addr2", "san_city", "san_state", "san_country", "san_zip")


def golden_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "golden_copy")


def deduplicate_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden row per entity id plus every unresolved row; written as delimited text."""
    golden = golden_copy(spark, data_dir)
    out = dedup_by_entity(golden)
    path = new_output_dir(spark, "golden_records")
    write_delimited(out, path, sep="|")
    return read_delimited(spark, path, golden.schema, sep="|")


def golden_one_row_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one golden row per resolved entity id."""
    return one_per_entity(golden_copy(spark, data_dir)).select(
        "entity_id", "rank", "place_id", "place_name", "surr_key", "bus_name", "confidence"
    )


def split_resolved_golden_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows split into resolved and unresolved outputs, read back with a flag."""
    cols = ["rank", "entity_id", "place_id", "surr_key", "bus_name", "comments", "confidence"]
    resolved, unresolved = split_resolved(golden_copy(spark, data_dir).select(*cols))
    r_path, u_path = new_output_dir(spark, "golden_resolved"), new_output_dir(spark, "golden_unresolved")
    resolved.write.parquet(r_path)
    unresolved.write.parquet(u_path)
    return (
        spark.read.parquet(r_path)
        .withColumn("resolved", F.lit(True))
        .unionByName(spark.read.parquet(u_path).withColumn("resolved", F.lit(False)))
        .select("resolved", *cols)
    )


def pivot_with_details(golden: DataFrame, details: DataFrame) -> DataFrame:
    """Golden rows with six address columns from their place's current details, then the
    golden columns without place_id and place_address."""
    cur = current_place_details(details)
    joined = golden.join(cur, "place_id", "left")
    san = pivot_components(F.col("components"))
    rest = [c for c in golden.columns if c not in ("place_id", "place_address")]
    return joined.select(*[san[c].alias(c) for c in SAN_COLUMNS], *rest)


def pivot_place_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each golden row's place address replaced by components from stored place details."""
    return pivot_with_details(golden_copy(spark, data_dir), read_table(spark, data_dir, "place_details"))


def retire_stale_golden_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The golden copy without resolutions to places that no longer exist; retired rows are written apart.

    A place is gone when its latest readable detail answer says NOT_FOUND."""
    golden = golden_copy(spark, data_dir)
    answers = read_table(spark, data_dir, "place_details").withColumn("_p", parse_details_json("details_json")).where("_p.parsed")
    status = answers.groupBy("place_id").agg(F.max_by(F.col("_p.status"), F.struct("fetched_at", "details_json")).alias("status"))
    gone = status.where(F.col("status") == "NOT_FOUND").select("place_id")
    golden.join(gone, "place_id", "left_semi").select(golden.columns).write.parquet(new_output_dir(spark, "golden_retired"))
    path = new_output_dir(spark, "golden_current")
    golden.join(gone, "place_id", "left_anti").select(golden.columns).write.parquet(path)
    return spark.read.parquet(path)
