"""Reviewer id lists: tokens of whitespace-separated ``id[,other][,score]`` entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per non-empty token, with ``id_text``: the token's text before its first comma."""
    tokens = lines.select(F.explode(F.split(F.col(line_col), "[ \t]+")).alias("token")).where(F.col("token") != "")
    return tokens.select("token", F.substring_index("token", ",", 1).alias("id_text"))


def distinct_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each distinct non-empty id text with how many tokens name it."""
    return (
        id_tokens(lines, line_col)
        .where(F.col("id_text") != "")
        .groupBy(F.col("id_text").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )


def fetch_by_ids(records: DataFrame, lines: DataFrame, id_col: str = "rec_id") -> DataFrame:
    """Records whose id is listed: a left-semi join, so each record row appears once per
    occurrence however often its id is listed.  Ids that are not integers are ignored."""
    ids = (
        id_tokens(lines)
        .where(F.col("id_text").rlike("^[+-]?[0-9]+$"))
        .select(F.col("id_text").try_cast("bigint").alias(id_col))
        .where(F.col(id_col).isNotNull())
        .distinct()
    )
    return records.join(ids, id_col, "left_semi")
