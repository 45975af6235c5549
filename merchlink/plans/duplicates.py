"""The deduplicated merchant list: groups of records that describe one business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlink.functions.text import key_field, vendor_of
from merchlink.operators.components import connected_components
from merchlink.operators.master import current_versions
from merchlink.operators.pivots import pivot_groups
from merchlink.operators.truth import choose_values
from merchlink.plans.common import merchant_records, unique_merchant_records, write_and_read_parquet
from merchlink.plans.scoring import likely_duplicate_pairs

COLUMNS = ("source_file", "line_no", "rec_id", "name", "addr1", "addr2", "city", "state", "zip", "country")


def group_records(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``group`` to records: the smallest (source_file, line_no) that links lead to.

    ``pairs`` links records by a_ and b_ file and line; records of equal rec_id are linked too."""
    ident = F.struct("source_file", "line_no")
    by_id = records.where(F.col("rec_id").isNotNull()).groupBy("rec_id").agg(F.min(ident).alias("b"), F.count("*").alias("n")).where("n > 1")
    same_id = records.select(ident.alias("a"), "rec_id").join(by_id, "rec_id").select("a", "b")
    side = lambda p: F.struct(F.col(f"{p}_source_file").alias("source_file"), F.col(f"{p}_line_no").alias("line_no")).alias(p)
    groups = connected_components(same_id.union(pairs.select(side("a"), side("b"))))
    found = groups.select("node.*", F.col("component").alias("group"))
    return records.join(found, ["source_file", "line_no"], "left").withColumn("group", F.coalesce("group", ident))


def merge_duplicate_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per business, the first by file and line, with the number of records in its group.

    Likely duplicates and deliveries of the same rec_id belong together, through chains of any
    length.  Every record's group is written for review."""
    records = unique_merchant_records(spark, data_dir, list(COLUMNS)).select(*COLUMNS)
    grouped = write_and_read_parquet(group_records(records, likely_duplicate_pairs(spark, data_dir)), "merchant_groups")
    first = F.min_by(F.struct(*COLUMNS), F.struct("source_file", "line_no")).alias("first")
    return grouped.groupBy("group").agg(first, F.count("*").alias("n_records")).select("first.*", "n_records")


def group_duplicates_without_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the founder of its group, to which it is linked directly.

    Likely duplicates and deliveries of the same rec_id are linked.  Where ``merge_duplicate_merchants``
    joins records through chains of links, these groups keep apart what only a chain connects."""
    records = unique_merchant_records(spark, data_dir, ["rec_id"])
    side = lambda p: F.struct(F.col(f"{p}_source_file").alias("source_file"), F.col(f"{p}_line_no").alias("line_no")).alias(p)
    pairs = likely_duplicate_pairs(spark, data_dir).where("not (a_rec_id <=> b_rec_id) or a_rec_id is null").select(side("a"), side("b"))
    nodes = records.select(F.struct("source_file", "line_no").alias("node"), F.col("rec_id").alias("key"))
    groups = pivot_groups(nodes, pairs).checkpoint()
    sizes = groups.groupBy("founder").agg(F.count("*").alias("n_records"))
    found = groups.join(sizes, "founder").select("node.*", "founder", "n_records")
    return records.join(found, ["source_file", "line_no"]).select(
        "source_file", "line_no", "rec_id",
        F.col("founder.source_file").alias("founder_source_file"), F.col("founder.line_no").alias("founder_line_no"), "n_records",
    )


GOLDEN_FIELDS = ("name", "addr1", "addr2", "city", "state", "zip", "country", "phone")


def build_golden_merchant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden record per business: each field's value is chosen by how reliable the vendors that claim it have proved."""
    records = unique_merchant_records(spark, data_dir, list(COLUMNS))
    grouped = group_records(records, likely_duplicate_pairs(spark, data_dir)).select("source_file", "line_no", "group").checkpoint()
    current = current_versions(merchant_records(spark, data_dir).select("rec_id", "source_file", "line_no", "updated_at", "loaded_at", *GOLDEN_FIELDS))
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), key_field(c).alias("value")) for c in GOLDEN_FIELDS]))
    claimed = current.join(grouped, ["source_file", "line_no"]).select("group", vendor_of("source_file").alias("source"), fields.alias("f"))
    claims = claimed.where("f.value <> ''").select(F.struct("group", "f.field").alias("item"), "source", F.col("f.value").alias("value")).distinct()
    chosen, _ = choose_values(claims)
    value_of = lambda c: F.max(F.when(F.col("item.field") == c, F.col("value"))).alias(c)
    values = chosen.groupBy(F.col("item.group").alias("group")).agg(*map(value_of, GOLDEN_FIELDS))
    return grouped.select("group").distinct().join(values, "group", "left").select("group.*", *GOLDEN_FIELDS)
