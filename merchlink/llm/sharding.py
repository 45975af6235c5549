"""Contiguous shards of equal size, from running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlink.session import ensure_checkpoint_dir

ADDED = ("shard", "slot")


def balanced_shards(rows: DataFrame, n_shards: int, order_by: list[str], size: str) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... within the shard).

    Rows are taken in the order of ``order_by`` and cut where the running total of
    ``size`` passes equal targets; a row belongs to the shard that holds its middle, so a
    shard's size is off by less than one row at each end.  Nulls come first, ties are
    ordered by the other columns, and whole-row repeats are interchangeable.  A null size
    counts as 0.  With fewer rows than shards, or rows longer than a shard, some shards
    stay empty.  Columns named shard or slot are replaced.

    Rows are range-partitioned and written once; each partition's total gives the next
    one its offset.  All columns of ``rows`` travel along, so pass narrow rows.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.drop(*ADDED)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (
        rows.withColumns({"_size": F.coalesce(F.col(size).cast("long"), F.lit(0)), "_tie": F.xxhash64(*rows.columns)})
        .repartitionByRange(*order, F.col("_tie"))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.sum("_size").alias("part_size"), F.count("*").alias("part_rows"))
    everything = Window.partitionBy()
    offsets = totals.select(  # one row per partition
        "_part",
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("_size_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("part_size").over(everything).alias("_total"),
    )
    within = Window.partitionBy("_part").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_size_before") + F.col("_running") - F.col("_size") / 2
    placed = (
        ranged.withColumns({"_running": F.sum("_size").over(within), "_row": F.count("*").over(within)})
        .join(F.broadcast(offsets), "_part")
        .withColumn("_row", F.col("_rows_before") + F.col("_row") - 1)
        .withColumn(
            "shard",
            F.when(F.col("_total") == 0, 0)
            .otherwise(F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.col("_total"))))
            .cast("int"),
        )
    )
    starts = placed.groupBy("shard").agg(F.min("_row").alias("_start"))  # one row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        *rows.columns, "shard", (F.col("_row") - F.col("_start")).alias("slot")
    )


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` to whole documents: contiguous in doc_id, equal in UTF-8 bytes plus one per row.

    Only ids and sizes are sorted; the first id of each shard then places every document
    without moving its text.  Rows with equal id and text stay together.  A null text has no bytes.
    """
    keys = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")
    )
    firsts = (
        balanced_shards(keys, n_shards, ["doc_id", "text_hash"], "size")
        .groupBy("shard")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
        .orderBy("shard")
        .collect()  # one row per shard
    )
    own = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    id_type = documents.schema["doc_id"].dataType
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        first = F.struct(F.lit(row["first"]["doc_id"]).cast(id_type).alias("doc_id"), F.lit(row["first"]["text_hash"]).alias("text_hash"))
        shard = F.when(own >= first, row["shard"]).otherwise(shard)
    return documents.withColumn("shard", shard)
