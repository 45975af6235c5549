"""Match probabilities for candidate pairs, with weights learned from the pairs themselves.

A pair's fields are compared as same, close, different or missing.  Fellegi and Sunter's model
says how often matches and non-matches show each outcome; the EM algorithm finds those
frequencies without labelled pairs.  Pairs with equal outcomes are alike for the model, so it
is fitted on the counts of outcome patterns: at most four to the power of the number of
fields, whatever the number of pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("same", "close", "different")


@dataclass(frozen=True)
class MatchModel:
    """Share of matches, and per field the frequencies of ``OUTCOMES`` among matches and non-matches."""

    share: float
    matches: np.ndarray
    others: np.ndarray


@dataclass(frozen=True)
class Start:
    share: float = 0.1
    matches: tuple[float, ...] = (0.8, 0.15, 0.05)
    others: tuple[float, ...] = (0.05, 0.15, 0.8)
    tolerance: float = 1e-7
    max_rounds: int = 10_000


def outcome(a: Column, b: Column, close_share: float = 0.25) -> Column:
    """How two values compare: missing if either is NULL or '', close up to ``close_share`` edits of the longer length."""
    longer = F.greatest(F.length(a), F.length(b))
    return (
        F.when(F.coalesce(a, F.lit("")) == "", "missing")
        .when(F.coalesce(b, F.lit("")) == "", "missing")
        .when(a == b, "same")
        .when(F.levenshtein(a, b) <= longer * close_share, "close")
        .otherwise("different")
    )


def _probabilities(seen: np.ndarray, model: MatchModel) -> np.ndarray:
    """Match probability of each pattern; ``seen`` is patterns x fields x outcomes (missing: all zero)."""
    with np.errstate(divide="ignore"):
        logs = lambda table: np.where(seen, np.log(table), 0.0).sum(axis=(1, 2))
        yes, no = np.log(model.share) + logs(model.matches), np.log1p(-model.share) + logs(model.others)
    best = np.maximum(yes, no)
    best = np.where(np.isfinite(best), best, 0.0)
    yes, no = np.exp(yes - best), np.exp(no - best)
    return np.divide(yes, yes + no, out=np.zeros_like(yes), where=yes + no > 0)


def fit_patterns(patterns: Sequence[Sequence[str]], counts: Sequence[int], start: Start = Start()) -> tuple[MatchModel, np.ndarray]:
    """Fit the model on outcome patterns and their counts; also gives each pattern's match probability."""
    seen = np.array([[[value == o for o in OUTCOMES] for value in pattern] for pattern in patterns])
    n = np.array(counts, float)
    fields = seen.shape[1]
    model = MatchModel(start.share, np.tile(start.matches, (fields, 1)), np.tile(start.others, (fields, 1)))
    for _ in range(start.max_rounds):
        match = _probabilities(seen, model)

        def shares(weights: np.ndarray, old: np.ndarray) -> np.ndarray:
            sums = (weights[:, None, None] * seen).sum(axis=0)
            total = sums.sum(axis=1, keepdims=True)
            return np.where(total > 0, sums / np.where(total > 0, total, 1), old)

        new = MatchModel(float((n * match).sum() / n.sum()), shares(n * match, model.matches), shares(n * (1 - match), model.others))
        change = max(abs(new.share - model.share), np.abs(new.matches - model.matches).max(), np.abs(new.others - model.others).max())
        model = new
        if change <= start.tolerance:
            break
    return model, _probabilities(seen, model)


def match_probabilities(pairs: DataFrame, outcomes: Mapping[str, Column], start: Start = Start()) -> DataFrame:
    """Add the named outcome columns and ``match_probability`` to ``pairs``; without pairs the result is empty."""
    compared = pairs.withColumns(dict(outcomes)).checkpoint()
    names = list(outcomes)
    counted = compared.groupBy(*names).count().collect()  # one row per pattern
    if not counted:
        return compared.withColumn("match_probability", F.lit(None).cast("double"))
    _, found = fit_patterns([r[:-1] for r in counted], [r["count"] for r in counted], start)
    rows = [(*r[:-1], float(p)) for r, p in zip(counted, found)]
    table = pairs.sparkSession.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", match_probability double")
    return compared.join(F.broadcast(table), names)
