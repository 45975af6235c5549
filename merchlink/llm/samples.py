"""Labelled samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for the rows whose CRC-32 of the id's text falls into the held-out fold (null id: false)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, id_column: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, the same on every run: those with the smallest hashes of their id.

    Pass narrow rows (ids and labels): each task keeps its own smallest and only those meet.
    """
    return rows.orderBy(F.xxhash64(id_column), *[c for c in rows.columns]).limit(max_rows)
