"""Text quality on an ordered scale: cumulative-link regression over hashed text features.

One set of feature weights gives each text a position f(x) on a single axis; ordered
thresholds cut the axis into grades: P(grade <= k) = sigmoid(threshold_k - f(x)).  From
these follow the expected grade and the probability of reaching any grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.llm.samples import bounded_sample
from merchlink.llm.text_features import TextSlice, buckets, distinct_per_row, mix, shapes_of, text_slices, words_of
from merchlink.llm.sharing import share

BITS = 18
FORMS = 1 << (BITS - 1)  # features from here on describe form, those below it words


@dataclass(frozen=True)
class OrdinalSettings:
    """Learning settings; ``max_rows`` bounds the rated documents that the fit reads."""

    rate: float = 0.1
    l2: float = 1e-4
    epochs: int = 6
    max_rows: int = 12000


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # one fewer than there are grades, increasing


def text_features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs: words, and how common each token shape and repetition is.

    A shape's frequency counts by powers of two of its share of the text, so that long
    and short texts of the same make look alike.
    """
    words = words_of(part)
    rows, found = words.rows, [(words.rows, buckets(words.hashes, BITS - 1))]
    shapes, bounds = shapes_of(part)
    shape_rows = np.repeat(np.arange(part.n_rows), np.diff(bounds))
    repeated = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))
    for at, kinds, totals in (
        (shape_rows, buckets(shapes, 24), np.diff(bounds)),
        (rows[1:][repeated], np.zeros(len(repeated), np.int64), np.diff(words.bounds)),
    ):
        keys, counts = np.unique((at << 24) | kinds, return_counts=True)
        row = keys >> 24
        level = np.floor(-np.log2(counts / np.maximum(totals[row], counts))).astype(np.uint64)
        named = (keys & 0xFFFFFF).astype(np.uint64) * np.uint64(64) + level
        found.append((row, FORMS + buckets(mix(named), BITS - 1)))
    return distinct_per_row(np.concatenate([r for r, _ in found]), np.concatenate([f for _, f in found]), BITS)


def feature_values(rows: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
    """Words and form weigh the same in every text: 1/sqrt(number of its features of that kind)."""
    kind = rows * 2 + (features >= FORMS)
    return 1.0 / np.sqrt(np.bincount(kind, minlength=2 * n_rows)[kind])


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(examples: list[tuple[np.ndarray, int]], n_grades: int, s: OrdinalSettings) -> OrdinalModel:
    """Stochastic gradient ascent on the likelihood, each coordinate at its own (AdaGrad) rate.

    The thresholds are kept in order.
    """
    w, seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6)
    grades = np.array([g for _, g in examples])
    below = np.array([(np.sum(grades <= k) + 1) / (len(grades) + 2) for k in range(n_grades - 1)])
    cuts = np.log(below / (1 - below))
    cut_seen = np.full(len(cuts), 1.0)
    values = [feature_values(np.zeros(len(at), np.int64), at, 1) for at, _ in examples]
    for _ in range(s.epochs):
        for (at, grade), x in zip(examples, values):
            position = w[at] @ x
            upper = _sigmoid(cuts[grade] - position) if grade < len(cuts) else 1.0
            lower = _sigmoid(cuts[grade - 1] - position) if grade else 0.0
            slope = (upper + lower - 1.0) * x  # of the log-likelihood, by each weight
            g = slope - s.l2 * w[at]
            seen[at] += g * g
            w[at] += s.rate * g / np.sqrt(seen[at])
            width = max(upper - lower, 1e-9)
            for k, sign, p in ((grade, 1.0, upper), (grade - 1, -1.0, lower)):
                if 0 <= k < len(cuts):
                    g = sign * p * (1 - p) / width
                    cut_seen[k] += g * g
                    cuts[k] += s.rate * g / np.sqrt(cut_seen[k])
            cuts = np.maximum.accumulate(cuts)
    return OrdinalModel(w.astype(np.float32), cuts)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            rows, features = text_features(part)
            offsets = np.searchsorted(rows, np.arange(part.n_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("grade").slice(part.first_row, part.n_rows),
                    batch.column("ordering").slice(part.first_row, part.n_rows),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(features.astype(np.int32))),
                ],
                names=["grade", "ordering", "features"],
            )


def fit(ratings: DataFrame, documents: DataFrame, n_grades: int, settings: OrdinalSettings = OrdinalSettings()) -> OrdinalModel:
    """Fit on ``ratings`` (doc_id, grade 0 to n_grades - 1) joined with ``documents`` (doc_id, text).

    Rows without a grade or id are left out.  At most ``settings.max_rows`` rated documents
    are read, chosen by hash; features are extracted in parallel and the updates run in
    one task over that bounded sample.  Without ratings, all grades are equally likely.
    """
    chosen = bounded_sample(
        ratings.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int")),
        "doc_id",
        settings.max_rows,
    )
    examples = (
        documents.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select("text", "grade", F.xxhash64("doc_id", "text").alias("ordering"))
        .mapInArrow(_featurize, "grade int, ordering long, features array<int>")
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            features = batch.column("features")
            flat, offsets = features.values.to_numpy(), features.offsets.to_numpy()
            grades, order = batch.column("grade").to_numpy(), batch.column("ordering").to_numpy()
            rows += [(order[i], flat[offsets[i] : offsets[i + 1]].copy(), int(grades[i])) for i in range(len(grades))]
        rows.sort(key=lambda r: r[0])
        model = fit_ordinal([r[1:] for r in rows], n_grades, settings)
        kept = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([kept, -1 - np.arange(n_grades - 1)]).astype(np.int32)),
                pa.array(np.concatenate([model.weights[kept], model.thresholds]).astype(np.float64)),
            ],
            names=["feature", "weight"],
        )

    model = examples.repartition(1).mapInArrow(train, "feature int, weight double").toPandas()
    if model.empty:
        even = np.arange(1, n_grades) / n_grades
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.log(even / (1 - even)))
    cuts, weights = model[model.feature < 0].sort_values("feature", ascending=False), model[model.feature >= 0]
    table = np.zeros(1 << BITS, np.float32)
    table[weights.feature.to_numpy()] = weights.weight
    return OrdinalModel(table, cuts.weight.to_numpy())


def positions(texts: pa.Array, model: OrdinalModel) -> np.ndarray:
    """Each text's place on the quality axis (null or empty: 0, the middle)."""
    found = np.zeros(len(texts))
    for part in text_slices(texts):
        rows, features = text_features(part)
        weighted = model.weights[features] * feature_values(rows, features, part.n_rows)
        found[part.first_row : part.first_row + part.n_rows] = np.bincount(rows, weighted, part.n_rows)
    return found


def grade(documents: DataFrame, model: OrdinalModel, at_least: int = 1) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, that of reaching grade ``at_least``.

    Whole texts are read.  Columns of these names are replaced, all others stay.  Null and
    empty texts sit in the middle of the axis and get the average grade.
    """
    shared = share(documents.sparkSession, model)  # 2**BITS weights, whatever the corpus

    @F.arrow_udf("struct<expected_grade: double, tail_probability: double>")
    def graded(texts: pa.Array) -> pa.Array:
        m = shared()
        reach = 1.0 - _sigmoid(m.thresholds[None, :] - positions(texts, m)[:, None])
        return pa.StructArray.from_arrays(
            [pa.array(reach.sum(axis=1)), pa.array(reach[:, at_least - 1])], names=["expected_grade", "tail_probability"]
        )

    found = documents.withColumn("expected_grade", graded(F.col("text")))
    return found.withColumns(
        {"tail_probability": F.col("expected_grade.tail_probability"), "expected_grade": F.col("expected_grade.expected_grade")}
    )
