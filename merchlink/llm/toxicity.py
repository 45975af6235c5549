"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The weights are fitted by FTRL-proximal: every coordinate has its own learning rate, and
the L1 term leaves all but the telling features at exactly zero.  The fitted model is a
short list of (feature, weight) pairs, bounded by the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.llm.samples import bounded_sample
from merchlink.llm.text_features import TextSlice, buckets, distinct_per_row, mix, text_slices, words_of

BITS = 20


@dataclass(frozen=True)
class FtrlSettings:
    """Learning settings; ``max_rows`` bounds the labelled documents that the fit reads."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    epochs: int = 5
    max_rows: int = 12000


@dataclass(frozen=True)
class SparseModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights
        return table


def gram_features(part: TextSlice) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, features) of single words, neighbouring pairs, and pairs that skip one word."""
    words = words_of(part)
    rows, h = words.rows, words.hashes
    found = [(rows, buckets(h, BITS))]
    for gap, factor in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        if len(h) > gap:
            same = rows[:-gap] == rows[gap:]
            pairs = mix(h[:-gap] * np.uint64(factor) + h[gap:])
            found.append((rows[gap:][same], buckets(pairs[same], BITS)))
    return found


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label")
        for part in text_slices(batch.column("text")):
            grams = gram_features(part)
            rows, features = distinct_per_row(
                np.concatenate([r for r, _ in grams]), np.concatenate([f for _, f in grams]), BITS
            )
            offsets = np.searchsorted(rows, np.arange(part.n_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    labels.slice(part.first_row, part.n_rows).cast(pa.int32()),
                    batch.column("ordering").slice(part.first_row, part.n_rows),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(features.astype(np.int32))),
                ],
                names=["label", "ordering", "features"],
            )


def ftrl(examples: list[tuple[np.ndarray, int]], size: int, s: FtrlSettings) -> tuple[np.ndarray, float]:
    """Weights and bias after ``s.epochs`` passes over (distinct features, label) examples."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    bias = size  # the last coordinate is on in every example and is not shrunk

    def weights(at: np.ndarray) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * s.l1) / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)
        return np.where((np.abs(z[at]) <= s.l1) & (at != bias), 0.0, w)

    for _ in range(s.epochs):
        for features, label in examples:
            at = np.append(features, bias)
            w = weights(at)
            p = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35)))
            g = p - label
            grown = np.sqrt(n[at] + g * g)
            z[at] += g - (grown - np.sqrt(n[at])) / s.alpha * w
            n[at] += g * g
    final = weights(np.arange(size + 1))
    return final[:size], float(final[size])


def fit(labelled: DataFrame, documents: DataFrame, settings: FtrlSettings = FtrlSettings()) -> SparseModel:
    """Fit on ``labelled`` (doc_id, label 0 or 1) joined with ``documents`` (doc_id, text).

    Rows with a null label count as unlabelled.  At most ``settings.max_rows`` labelled
    documents are read, chosen by hash.  Features are extracted in parallel; the
    updates, which depend on each other, run in one task over that bounded sample.
    Without labelled documents every weight is zero and every score one half.
    """
    chosen = bounded_sample(
        labelled.where("label is not null and doc_id is not null").select("doc_id", "label"), "doc_id", settings.max_rows
    )
    examples = (
        documents.select("doc_id", "text")
        .join(chosen, "doc_id")
        .select("text", "label", F.xxhash64("doc_id", "text").alias("ordering"))
        .mapInArrow(_featurize, "label int, ordering long, features array<int>")
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            features = batch.column("features")
            flat, offsets = features.values.to_numpy(), features.offsets.to_numpy()
            labels, order = batch.column("label").to_numpy(), batch.column("ordering").to_numpy()
            rows += [(order[i], flat[offsets[i] : offsets[i + 1]].copy(), int(labels[i])) for i in range(len(labels))]
        rows.sort(key=lambda r: r[0])
        weights, bias = ftrl([r[1:] for r in rows], 1 << BITS, settings)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(kept, -1).astype(np.int32)), pa.array(np.append(weights[kept], bias))],
            names=["feature", "weight"],
        )

    model = examples.repartition(1).mapInArrow(train, "feature int, weight double").toPandas()
    is_bias = model.feature == -1
    return SparseModel(
        model.feature[~is_bias].to_numpy(np.int64),
        model.weight[~is_bias].to_numpy(),
        float(model.weight[is_bias].sum()),
    )


def score_texts(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text; a null or empty text gets the bias alone."""
    scores = np.full(len(texts), bias, np.float64)
    for part in text_slices(texts):
        rows, features = [], []
        for r, f in gram_features(part):
            telling = table[f] != 0
            rows.append(r[telling])
            features.append(f[telling])
        r, f = distinct_per_row(np.concatenate(rows), np.concatenate(features), BITS)
        scores[part.first_row : part.first_row + part.n_rows] += np.bincount(r, table[f], part.n_rows)
    return 1.0 / (1.0 + np.exp(-np.clip(scores, -35, 35)))


def score(documents: DataFrame, model: SparseModel, column: str = "toxicity") -> DataFrame:
    """Add ``column``, the probability that each whole text is toxic; other columns stay.

    A column of that name is replaced.  Null and empty texts get the model's base rate.
    """
    # a table of 2**BITS weights, whatever the corpus
    shared = documents.sparkSession.sparkContext.broadcast((model.dense(), model.bias))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, *shared.value))

    return documents.withColumn(column, toxicity(F.col("text")))
