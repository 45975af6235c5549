"""Pair scoring: apply a list of (column, measure) comparisons to candidate pairs.

Scores are reported as they are: no threshold, weight or total.  Each measure
records which direction is closer, so callers never average raw scores blindly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.functions.similarity import Measure, measure


@dataclass(frozen=True)
class Comparison:
    """Compare ``left_<column>`` with ``right_<column>`` by ``measure``."""

    column: str
    measure: str | Measure
    out: str | None = None

    def output(self) -> str:
        return self.out or f"{self.column}_score"


def compare_pairs(pairs: DataFrame, comparisons: Sequence[Comparison], keys: Sequence[str]) -> DataFrame:
    """One projection: the key columns, then per comparison left value, right value, score."""
    cols = [F.col(k) for k in keys]
    for cmp in comparisons:
        m = measure(cmp.measure)
        left, right = F.col(f"left_{cmp.column}"), F.col(f"right_{cmp.column}")
        cols += [left, right, m.score(left, right).alias(cmp.output())]
    return pairs.select(*cols)


def score_by_names(pairs: DataFrame, a: str, b: str, names: Sequence[str | Measure], keys: Sequence[str]) -> DataFrame:
    """One row per pair and measure: upper-cased measure name, score as double, direction.

    Unknown names fail before any work starts.
    """
    chosen = [measure(n) for n in names]
    per_measure = F.array(
        *[
            F.struct(F.lit(m.name).alias("measure"), m.score(a, b).alias("score"), F.lit(m.closer).alias("closer"))
            for m in chosen
        ]
    )
    return pairs.select(*keys, F.explode(per_measure).alias("_m")).select(*keys, "_m.measure", "_m.score", "_m.closer")
