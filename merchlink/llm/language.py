"""Language of mixed-language text: per-word scores, joined into spans by Viterbi decoding.

Each word is scored for every language by its letter trigrams.  The ranges of code points
a word is written in narrow the candidates: a language that was hardly ever seen in a
word's script is ruled out for it.  A penalty for switching languages between
neighbouring words then settles words that several languages share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.llm.joins import join_parameters
from merchlink.llm.text_features import LOWER, TextSlice, text_slices, words_of
from merchlink.llm.sharing import share

BITS = 16
UNDETERMINED = "und"

# First code point of each script's range, in order; a range ends where the next begins.
SCRIPT_RANGES = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "devanagari"),
    (0x0980, "other indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x20000, "han"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


@dataclass(frozen=True)
class LanguageSettings:
    """``docs_per_language`` bounds the sample of each language that the model is fitted on."""

    docs_per_language: int = 3000
    switch_penalty: float = 6.0
    least_script_share: float = 0.001


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    trigrams: np.ndarray  # log-probability of each trigram bucket, by language
    scripts: np.ndarray  # 0, or a large negative score, for each script and language
    switch_penalty: float


def trigrams_of(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around every byte, and whether the byte belongs to a letter."""
    low = LOWER[part.data].astype(np.uint32)
    letters = (low >= ord("a")) | (low >= 0x80)
    low[~letters] = 0
    before, after = np.zeros_like(low), np.zeros_like(low)
    before[1:], after[:-1] = low[:-1], low[1:]
    edges = part.bounds[(part.bounds > 0) & (part.bounds < len(low))]
    before[edges], after[edges - 1] = 0, 0
    code = (before << np.uint32(16)) | (low << np.uint32(8)) | after
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BITS), letters


def scripts_of(part: TextSlice, starts: np.ndarray) -> np.ndarray:
    """Index into SCRIPTS of the first character of each word."""
    data = np.concatenate([part.data, np.zeros(3, np.uint8)]).astype(np.int64)
    b0, b1, b2, b3 = (data[starts + k] for k in range(4))
    code = np.where(b0 < 0x80, b0, ((b0 & 0x1F) << 6) | (b1 & 0x3F))
    code = np.where(b0 >= 0xE0, ((b0 & 0x0F) << 12) | ((b1 & 0x3F) << 6) | (b2 & 0x3F), code)
    code = np.where(b0 >= 0xF0, ((b0 & 0x07) << 18) | ((b1 & 0x3F) << 12) | ((b2 & 0x3F) << 6) | (b3 & 0x3F), code)
    return _RANGE_SCRIPT[np.searchsorted(_RANGE_STARTS, code, side="right") - 1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of one task's texts, by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for part in text_slices(batch.column("text")):
            codes, letters = trigrams_of(part)
            words = words_of(part)
            scripts = scripts_of(part, words.starts)
            for row in range(part.n_rows):
                total = counts.setdefault(langs[part.first_row + row], np.zeros((1 << BITS) + len(SCRIPTS), np.int64))
                span = slice(part.bounds[row], part.bounds[row + 1])
                np.add.at(total, codes[span][letters[span]], 1)
                np.add.at(total, (1 << BITS) + scripts[words.bounds[row] : words.bounds[row + 1]], 1)
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
            names=["lang", "bucket", "n"],
        )


def fit(labelled: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Count trigrams and scripts over labelled texts (doc_id, text, lang; null lang: left out).

    Reads about ``docs_per_language`` texts of each language, chosen by hash of the id, or
    all where there are fewer.  The model holds a fixed number of values per language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n_docs"))
    share = F.lit(float(settings.docs_per_language)) / F.col("n_docs")
    position = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = (
        join_parameters(labelled, sizes, "lang")
        .where(position < share)
        .select("text", "lang")
        .mapInArrow(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(counts.lang.unique()))
    table = np.zeros((len(languages), (1 << BITS) + len(SCRIPTS)))
    index = {lang: i for i, lang in enumerate(languages)}
    table[counts.lang.map(index).to_numpy(int), counts.bucket.to_numpy(int)] = counts.n.to_numpy()
    grams, scripts = table[:, : 1 << BITS] + 0.1, table[:, 1 << BITS :]
    share_seen = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    possible = share_seen >= settings.least_script_share
    possible[:, ~possible.any(axis=0)] = True  # a script that no language was seen in rules out none
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
        np.where(possible, 0.0, -1000.0).T.astype(np.float32).copy(),
        settings.switch_penalty,
    )


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each word, where changing the label between neighbours costs ``penalty``.

    ``scores`` has a row per word, ``bounds`` the first word of each document.  All
    documents advance together, the longest first, so each step is a few array operations.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    came_from = np.empty(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    own = np.arange(scores.shape[1])
    last = np.zeros(len(lengths), np.int64)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        if step and n < active[step - 1]:
            last[n : active[step - 1]] = best[n : active[step - 1]].argmax(axis=1)
        now, at = best[:n], first[:n] + step
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        came_from[at] = np.where(now >= switched, own, top[:, None])
        now = np.maximum(now, switched) + scores[at]
        best[:n] = now - now.max(axis=1, keepdims=True)
    if len(active):
        last[: active[-1]] = best[: active[-1]].argmax(axis=1)
    labels = np.empty(len(scores), np.int64)
    current = last
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = first[:n] + step
        labels[at] = current[:n]
        current[:n] = came_from[at, current[:n]]
    return labels


def label_words(part: TextSlice, model: LanguageModel):
    """Words of a slice that have letters, with their scores and their decoded language."""
    words = words_of(part)
    codes, letters = trigrams_of(part)
    n_letters = np.concatenate([[0], np.cumsum(letters)])
    lettered = n_letters[words.ends] > n_letters[words.starts]
    starts, ends, rows = words.starts[lettered], words.ends[lettered], words.rows[lettered]
    bounds = np.searchsorted(rows, np.arange(part.n_rows + 1))
    if not len(starts):
        return starts, ends, bounds, np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64)
    # the bytes of a word run from its start to the next word's; those between words count nothing
    per_byte = model.trigrams[codes]
    per_byte[~letters] = 0
    scores = np.add.reduceat(per_byte, starts, axis=0)
    scores += model.scripts[scripts_of(part, starts)]
    scores -= scores.max(axis=1, keepdims=True)
    return starts, ends, bounds, scores, viterbi(scores, bounds, model.switch_penalty)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every whole text: adds ``language``, ``language_score`` and ``language_spans``.

    ``language_spans`` lists (start, length, language): the byte offset in the UTF-8 text
    and the byte length of each run of words in one language.  ``language`` is the one with the most
    letters' bytes, ties to the first by name, and ``language_score`` its share of them.  A null text, or
    one without a letter, gets ``und``, 0 and no spans.  So does every text if nothing was
    learned.  Columns of these names are replaced; all others stay.
    """
    shared = share(documents.sparkSession, model)  # fixed size per language
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("language", pa.string())]))
    result_type = "struct<language: string, score: double, spans: array<struct<start: int, length: int, language: string>>>"

    @F.arrow_udf(result_type)
    def languages_of(texts: pa.Array) -> pa.Array:
        m = shared()
        names = pa.array([*m.languages, UNDETERMINED])
        chosen, scores, span_parts = [], [], []
        for part in text_slices(texts):
            if not m.languages:
                starts, ends, bounds, labels = (np.zeros(0, np.int64),) * 2 + (np.zeros(part.n_rows + 1, np.int64), np.zeros(0, np.int64))
            else:
                starts, ends, bounds, _, labels = label_words(part, m)
            rows = np.repeat(np.arange(part.n_rows), np.diff(bounds))
            bytes_in = np.zeros((part.n_rows, len(m.languages) + 1))
            np.add.at(bytes_in, (rows, labels), ends - starts)
            total = bytes_in.sum(axis=1)
            top = np.where(total > 0, bytes_in.argmax(axis=1), len(m.languages))
            chosen.append(top)
            scores.append(bytes_in[np.arange(part.n_rows), top] / np.maximum(total, 1))
            opens = np.flatnonzero(np.diff(rows, prepend=-1).astype(bool) | np.diff(labels, prepend=-1).astype(bool))
            closes = np.append(opens[1:], len(rows))[: len(opens)] - 1
            at = starts[opens]
            span_parts.append(
                pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rows[opens], np.arange(part.n_rows + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays(
                        [
                            pa.array((at - part.bounds[rows[opens]]).astype(np.int32)),
                            pa.array((ends[closes] - at).astype(np.int32)),
                            names.take(pa.array(labels[opens])),
                        ],
                        fields=list(spans_type.value_type),
                    ),
                )
            )
        if not chosen:
            chosen, scores, span_parts = [np.zeros(0, np.int64)], [np.zeros(0)], [pa.array([], spans_type)]
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate(chosen))), pa.array(np.concatenate(scores)), pa.concat_arrays(span_parts)],
            names=["language", "score", "spans"],
        )

    # JVM regular expressions know every Unicode letter, the byte ranges above only those of ASCII
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = documents.withColumn("language", languages_of(F.when(has_letter, F.col("text"))))
    return found.withColumns(
        {
            "language_score": F.col("language.score"),
            "language_spans": F.col("language.spans"),
            "language": F.col("language.language"),
        }
    )
