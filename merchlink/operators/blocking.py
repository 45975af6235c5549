"""Multi-pass sorted-neighbourhood blocking (Hernandez and Stolfo, 1995).

Each pass gives every record a blocking key, sorts all records by that key and
pairs each record with its ``window - 1`` predecessors in sort order.  The key only
orders the rows: pairs cross block boundaries.

The expensive part on a cluster is the global sort position.  ``global_positions``
range-partitions on the full sort key (pass, key, then the record id), so even one
key holding a third of all rows splits over many tasks.  It writes that
layout once as compressed columns, counts rows per partition (a table of
partitions x passes rows, safe to broadcast) and turns the counts into offsets.
Pairs then come from rows dealt into short stretches of positions, so every row is
shuffled once and no stretch depends on how often a key occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlink.functions.keys import blocking_key
from merchlink.session import ensure_checkpoint_dir, new_output_dir
from merchlink.sources.tables import write_parquet


STRETCH = 4096  # positions that are paired in one group
ROWS_PER_TASK = 500_000  # rows that a task sorts or groups in memory


@dataclass(frozen=True)
class BlockingPass:
    """One pass: an ordered key spec of (column, prefix length) and a window size."""

    pass_no: int
    parts: tuple[tuple[str, int], ...]
    window: int = 4

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("a sorted-neighbourhood window must be at least 2")
        if not self.parts:
            raise ValueError("a pass needs at least one key part")


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """How many tasks should share ``n_rows`` rows, so that the memory of one does not grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_TASK))


def blocking_keys(df: DataFrame, passes: Sequence[BlockingPass], keep: Sequence[str]) -> DataFrame:
    """One row per record and pass: ``pass_no``, the ``keep`` columns and ``block_key``.

    All passes come from one scan: the keys are built as an array and exploded.
    """
    if not passes:
        raise ValueError("at least one pass is required")
    per_pass = F.array(
        *[
            F.struct(F.lit(p.pass_no).cast("int").alias("pass_no"), blocking_key(p.parts).alias("block_key"))
            for p in passes
        ]
    )
    return df.select(*keep, F.explode(per_pass).alias("_k")).select(
        F.col("_k.pass_no").alias("pass_no"), *keep, F.col("_k.block_key").alias("block_key")
    )


def sort_by_block(
    keyed: DataFrame, order_cols: Sequence[str], group_col: str = "pass_no", num_partitions: int | None = None
) -> DataFrame:
    """Lay rows out in (group, order_cols) order: range partitions, each sorted.

    Reading the partitions in index order gives the rows in global order, and a
    hot key spreads over several partitions because the order columns break ties.
    """
    n = num_partitions or int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [group_col, *order_cols]
    return keyed.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def global_positions(
    keyed: DataFrame,
    order_cols: Sequence[str],
    group_col: str = "pass_no",
    pos_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add each row's 1-based position in ``order_cols`` order within its group.

    ``order_cols`` must make the order total (end with a unique record id), so the
    positions are a permutation of 1..n per group whatever the partitioning.
    """
    spark = keyed.sparkSession
    path = new_output_dir(spark, "positions")
    laid = sort_by_block(keyed, order_cols, group_col, num_partitions)
    write_parquet(laid.withColumn("_part", F.spark_partition_id()).withColumn("_idx", F.monotonically_increasing_id()), path)
    laid = spark.read.parquet(path)
    stats = laid.groupBy("_part", group_col).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        group_col,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per (partition, group): bounded by the partition count, so broadcast.
    return (
        laid.join(F.broadcast(offsets), ["_part", group_col])
        .withColumn(pos_col, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_idx", "_first", "_offset")
    )


def neighbourhood_pairs(
    positioned: DataFrame,
    windows: dict[int, int] | int,
    carry: Sequence[str],
    group_col: str = "pass_no",
    pos_col: str = "pos",
    num_tasks: int | None = None,
) -> DataFrame:
    """Pair each row with the rows up to ``window - 1`` positions before it.

    ``windows`` maps a group (pass) to its window, or is one window for all.
    The earlier row is ``left_*``, the later one ``right_*``; ``carry`` columns are
    copied to both sides.  Rows are dealt once into stretches of ``STRETCH`` positions, whatever
    the window; the last few rows of a stretch also go to the next one, so no pair is lost.
    ``num_tasks`` deals the stretches over so many tasks.
    """
    if isinstance(windows, int):
        span, longest = F.lit(windows - 1), windows - 1
        smallest = windows
    else:
        span, longest, smallest = F.lit(0), max(windows.values()) - 1, min(windows.values())
        for group, window in windows.items():
            span = F.when(F.col(group_col) == group, F.lit(window - 1)).otherwise(span)
    if smallest < 2:
        raise ValueError("a sorted-neighbourhood window must be at least 2")
    size = max(STRETCH, longest)
    stretch = F.floor((F.col(pos_col) - 1) / size)
    also_next = F.when((F.col(pos_col) - 1) % size >= size - longest, stretch + 1)
    dealt = positioned.select(
        group_col, F.col(pos_col).alias("right_pos"), *[F.col(c).alias(f"right_{c}") for c in carry],
        stretch.alias("_own"), F.explode(F.array_compact(F.array(stretch, also_next))).alias("_stretch"),
    )
    if num_tasks:
        dealt = dealt.repartition(num_tasks, group_col, "_stretch")
    order = Window.partitionBy(group_col, "_stretch").orderBy("right_pos")
    row = F.struct(F.col("right_pos").alias("left_pos"), *[F.col(f"right_{c}").alias(f"left_{c}") for c in carry])
    before = F.array_compact(F.array(*[F.when(F.lit(back) <= span, F.lag(row, back).over(order)) for back in range(1, longest + 1)]))
    pairs = dealt.withColumn("_before", before).where(F.col("_own") == F.col("_stretch")).withColumn("_left", F.explode("_before"))
    return pairs.select(
        group_col,
        "_left.left_pos",
        *[f"_left.left_{c}" for c in carry],
        "right_pos",
        *[f"right_{c}" for c in carry],
    )


def block_profile(keyed: DataFrame, group_col: str = "pass_no", key_col: str = "block_key") -> DataFrame:
    """Size and first sorted position of every (group, key) block.

    Records are only counted, not sorted: partial aggregation runs map-side, so a hot key costs
    one row per task, and positions are running totals of the sizes in key order.
    """
    ensure_checkpoint_dir(keyed.sparkSession)
    sizes = keyed.groupBy(group_col, key_col).agg(F.count(F.lit(1)).alias("n_records"))
    laid = sort_by_block(sizes, [key_col], group_col).checkpoint().withColumn("_part", F.spark_partition_id())
    before = lambda w: F.coalesce(F.sum("n_records").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per (partition, group): bounded by the partition count, so broadcast.
    totals = laid.groupBy("_part", group_col).agg(F.sum("n_records").alias("n_records"))
    offsets = totals.select("_part", group_col, before(Window.partitionBy(group_col).orderBy("_part")).alias("_offset"))
    in_part = before(Window.partitionBy("_part", group_col).orderBy(key_col))
    return laid.withColumn("_before", in_part).join(F.broadcast(offsets), ["_part", group_col]).select(
        group_col, key_col, "n_records", (F.col("_offset") + F.col("_before") + 1).alias("first_pos")
    )


def smaller_first(pairs: DataFrame, id_cols: Sequence[str], group_col: str = "pass_no") -> DataFrame:
    """The pairs of all groups with ``a_`` the smaller and ``b_`` the larger id."""
    left = F.struct(*[F.col(f"left_{c}").alias(c) for c in id_cols])
    right = F.struct(*[F.col(f"right_{c}").alias(c) for c in id_cols])
    norm = pairs.select(group_col, F.least(left, right).alias("_a"), F.greatest(left, right).alias("_b"))
    return norm.select(group_col, *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in id_cols])


def unordered_pairs(pairs: DataFrame, id_cols: Sequence[str], group_col: str = "pass_no", num_tasks: int | None = None) -> DataFrame:
    """Each unordered pair once, ``a_`` the smaller id and ``b_`` the larger, with the
    number of distinct groups (passes) that produced it."""
    return count_groups(smaller_first(pairs, id_cols, group_col), group_col, num_tasks)


def count_groups(pairs: DataFrame, group_col: str = "pass_no", num_tasks: int | None = None) -> DataFrame:
    """Each distinct row of the other columns once, with the number of distinct groups (``n_passes``).

    Rows are dealt before they are counted: counting distinct groups would else move every row twice."""
    columns = [c for c in pairs.columns if c != group_col]
    dealt = pairs.repartition(num_tasks, *columns) if num_tasks else pairs.repartition(*columns)
    return dealt.groupBy(*columns).agg(F.countDistinct(group_col).cast("int").alias("n_passes"))
