"""Joining documents with tables of one row per group, such as sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def join_parameters(rows: DataFrame, parameters: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` (nulls equal), sending ``parameters`` to every task if it is small.

    Its rows are counted, so pass a table that is cheap to count.  Beyond
    ``BROADCAST_ROWS`` rows both sides are shuffled, and skewed keys are split at run time.
    """
    renamed = parameters.withColumnRenamed(key, "parameter_key")
    if renamed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        renamed = F.broadcast(renamed)
    return rows.join(renamed, rows[key].eqNullSafe(renamed["parameter_key"]), how).drop("parameter_key")


BROADCAST_VALUES = 2_000_000


def with_keys() -> Column:
    """``doc_key``: rows of equal doc_id and text share it, and so their result."""
    return F.xxhash64("doc_id", "text").alias("doc_key")


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str = "inner", values: Column | None = None) -> DataFrame:
    """Join documents with a table that often concerns only some of them, leaving texts where they are if possible.

    ``few`` goes to every task if it holds at most ``BROADCAST_VALUES`` numbers, counting
    ``values`` (default 1) for each row; otherwise both sides are shuffled.  Pass a written table.
    """
    held = few.agg(F.sum((values if values is not None else F.lit(0)) + 1)).first()[0] or 0
    return rows.join(F.broadcast(few) if held <= BROADCAST_VALUES else few, key, how)
