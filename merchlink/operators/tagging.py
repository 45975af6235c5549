"""A trained tagger for one-line addresses: a structured perceptron with Viterbi decoding.

Every word of an address gets one of the 25 labels of ``functions.address``.  The best labelling
maximizes the sum of the words' feature weights and of the weights of neighbouring labels.
Training corrects those weights whenever the best labelling differs from the right one
(Collins, 2002), and averages them over all steps.

Right labels come from the records themselves: a record's city, state, zip and street columns say
which words of its one-line address they are.  Words that no column shows, such as units,
boxes and recipients, take their labels from the rules of ``functions.address``.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.functions.address import DIRECTIONALS, LABELS, OCCUPANCY_TYPES, PRE_MODIFIERS, STATE_CODES, STREET_TYPES, append_segments

BITS = 15
N = len(LABELS)
NUMBER = {label: i for i, label in enumerate(LABELS)}
FOLDS = 2
COLUMNS = ("addr1", "city", "state", "zip")
_LEXICONS = {"type": set(STREET_TYPES), "dir": set(DIRECTIONALS), "unit": set(OCCUPANCY_TYPES), "state": set(STATE_CODES)}


@dataclass(frozen=True)
class Training:
    """``max_addresses`` bounds the different addresses that each model learns from."""

    max_addresses: int = 6000
    epochs: int = 4


def address_words(text: str) -> list[tuple[str, bool]]:
    """The words of an address, each with whether a comma follows it."""
    parts = re.findall(r"[^\s,]+|,", text)
    return [(word, parts[i + 1 : i + 2] == [","]) for i, word in enumerate(parts) if word != ","]


def word_features(words: list[tuple[str, bool]]) -> np.ndarray:
    """One row of hashed features for each word: its letters, form and place, and its neighbours' forms."""
    upper = [w.upper() for w, _ in words]
    kinds = []
    for w in upper:
        found = [name for name, lexicon in _LEXICONS.items() if w in lexicon]
        kinds.append("+".join(found) or re.sub(r"[A-Z]+", "A", re.sub(r"[^\W\d_]", "A", w)) if not w.isdigit() else f"d{min(len(w), 6)}")
    rows, last = [], len(words) - 1
    near = lambda seq, i: seq[i] if 0 <= i <= last else "-"
    for i, w in enumerate(upper):
        comma, before = words[i][1], i > 0 and words[i - 1][1]
        later_type = any(u in _LEXICONS["type"] for u in upper[i + 1 :])
        earlier_type = any(u in _LEXICONS["type"] for u in upper[:i])
        names = (
            "1", f"w{w}", f"k{kinds[i]}", f"s{w[-3:]}", f"p{min(i, 3)}", f"e{min(last - i, 3)}", f"c{comma}{before}",
            f"-k{near(kinds, i - 1)}", f"+k{near(kinds, i + 1)}", f"-w{near(upper, i - 1)}", f"+w{near(upper, i + 1)}",
            f"kk{near(kinds, i - 1)}|{kinds[i]}|{near(kinds, i + 1)}", f"--{near(kinds, i - 2)}|{near(kinds, i - 1)}|{kinds[i]}",
            f"t{earlier_type}{later_type}{kinds[i]}", f"te{earlier_type}{later_type}{min(last - i, 3)}",
        )
        rows.append([zlib.crc32(n.encode()) & ((1 << BITS) - 1) for n in names])
    return np.array(rows, np.int64)


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The labels with the greatest sum of word ``scores`` (words x labels) and ``moves`` (label to label)."""
    best = scores[0]
    back = np.zeros(scores.shape, np.int64)
    for i in range(1, len(scores)):
        sums = best[:, None] + moves
        back[i] = sums.argmax(axis=0)
        best = sums.max(axis=0) + scores[i]
    labels = np.zeros(len(scores), np.int64)
    labels[-1] = best.argmax()
    for i in range(len(scores) - 1, 0, -1):
        labels[i - 1] = back[i, labels[i]]
    return labels


def fit(examples: list[tuple[np.ndarray, np.ndarray]], epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Averaged weights of features and label pairs after ``epochs`` passes over (features, right labels)."""
    words, moves = np.zeros((1 << BITS, N)), np.zeros((N, N))
    word_sums, move_sums, step = np.zeros_like(words), np.zeros_like(moves), 1
    order = list(range(len(examples)))
    for epoch in range(epochs):
        random.Random(epoch).shuffle(order)
        for at in order:
            features, right = examples[at]
            guess = viterbi(words[features].sum(axis=1), moves)
            for i in np.flatnonzero(guess != right):
                for label, sign in ((right[i], 1), (guess[i], -1)):
                    np.add.at(words[:, label], features[i], sign)
                    np.add.at(word_sums[:, label], features[i], sign * step)
            if (guess != right).any():
                for path, sign in ((right, 1), (guess, -1)):
                    np.add.at(moves, (path[:-1], path[1:]), sign)
                    np.add.at(move_sums, (path[:-1], path[1:]), sign * step)
            step += 1
    return words - word_sums / step, moves - move_sums / step


def _place_of(part: list[str], words: list[str], last: bool) -> range:
    """Where ``part`` stands in ``words`` as consecutive words (its last or first place; empty if nowhere)."""
    starts = [i for i in range(len(words) - len(part) + 1) if part and words[i : i + len(part)] == part]
    return range(starts[-1 if last else 0], starts[-1 if last else 0] + len(part)) if starts else range(0)


def _street_labels(words: list[str]) -> list[str]:
    """Labels of the words of a street column, such as ``12 N OAK ST``."""
    labels = ["StreetName"] * len(words)
    first, end = 0, len(words)
    if words and words[0][:1].isdigit() and len(words) > 1:
        labels[0], first = "AddressNumber", 1
    if end - first > 2 and words[end - 1] in _LEXICONS["dir"] and words[end - 2] in _LEXICONS["type"]:
        end -= 1
        labels[end] = "StreetNamePostDirectional"
    if end - first > 1 and words[end - 1] in _LEXICONS["type"]:
        end -= 1
        labels[end] = "StreetNamePostType"
    if end - first > 1 and words[first] in _LEXICONS["dir"]:
        labels[first] = "StreetNamePreDirectional"
        first += 1
    if end - first > 1 and words[first] in PRE_MODIFIERS:
        labels[first] = "StreetNamePreModifier"
    return labels


def right_labels(address: str, columns: dict[str, str | None], rules: dict[str, str]) -> list[str] | None:
    """The label of each word, from the record's columns first and from rule-based parts for the rest.

    None if the city or any word remains without a label: such an address teaches nothing."""
    words = [w.upper() for w, _ in address_words(address)]
    labels: list[str | None] = [None] * len(words)
    column = lambda name: [w.upper() for w, _ in address_words(columns.get(name) or "")]
    zip_words = column("zip")
    for i in _place_of(zip_words, words, last=True) or _place_of([z[:5] for z in zip_words], words, last=True):
        labels[i] = "ZipCode"
    open_words = [w if label is None else "" for w, label in zip(words, labels)]  # some city columns repeat the zip
    city = _place_of(column("city"), open_words, last=True)
    if not city:
        return None
    for i in city:
        labels[i] = "PlaceName"
    for i in _place_of(column("state"), words, last=True):
        labels[i] = labels[i] or ("StateName" if i >= city.stop else None)
    street = column("addr1")
    for i, label in zip(_place_of(street, words, last=False), _street_labels(street)):
        labels[i] = labels[i] or label
    for label, value in rules.items():
        for word in [w.upper() for w, _ in address_words(value or "")]:
            free = [i for i, w in enumerate(words) if w == word and labels[i] is None]
            if free:
                labels[free[0]] = label
    return None if None in labels else labels  # type: ignore[return-value]


def text_key(c: Column) -> Column:
    """Addresses that differ in case and white space alone share this key, and so their fold."""
    return F.xxhash64(F.regexp_replace(F.upper(c), r"[\s ]+", ""))


def fold_of(c: Column) -> Column:
    return F.pmod(text_key(c), F.lit(FOLDS)).cast("int")


def _train(settings: Training):
    def train(table: pa.Table) -> pa.Table:
        examples = []
        for row in table.to_pylist():
            labels = right_labels(row["address"], row, {label: row[label] for label in LABELS})
            if labels:
                examples.append((word_features(address_words(row["address"])), np.array([NUMBER[x] for x in labels])))
        words, moves = fit(examples, settings.epochs)
        return pa.table({
            "fold": pa.array([table["fold"][0].as_py()], pa.int32()),
            "words": pa.array([words.astype(np.float32).tobytes()]),
            "moves": pa.array([moves.astype(np.float32).tobytes()]),
        })

    return train


def train_models(records: DataFrame, address: str, settings: Training = Training()) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """One model for each fold, trained on other folds' addresses alone.

    ``records`` has the address and the columns addr1, city, state and zip.  Of each fold's different
    addresses, those with the smallest keys are read, ``settings.max_addresses`` at most."""
    known = records.where(F.col(address).isNotNull() & (F.coalesce("city", F.lit("")) != ""))
    each = known.groupBy(text_key(F.col(address)).alias("key")).agg(F.min(F.struct(F.col(address).alias("address"), *COLUMNS)).alias("r"))
    each = each.select("key", F.pmod("key", F.lit(FOLDS)).cast("int").alias("own_fold"), "r.*")
    samples = None
    for fold in range(FOLDS):
        sample = each.where(F.col("own_fold") != fold).orderBy("key").limit(settings.max_addresses).withColumn("fold", F.lit(fold))
        samples = sample if samples is None else samples.union(sample)
    examples = append_segments(samples, "address")
    trained = examples.groupBy("fold").applyInArrow(_train(settings), "fold int, words binary, moves binary").toArrow().to_pylist()
    array = lambda b, shape: np.frombuffer(b, np.float32).reshape(shape)
    return {t["fold"]: (array(t["words"], (-1, N)), array(t["moves"], (N, N))) for t in trained}


def tag_words(text: str, model: tuple[np.ndarray, np.ndarray]) -> dict[str, str]:
    """The parts of one address by label; words of a label are joined by one space."""
    words = address_words(text)
    parts: dict[str, list[str]] = {}
    if words:
        for (word, _), label in zip(words, viterbi(model[0][word_features(words)].sum(axis=1), model[1])):
            parts.setdefault(LABELS[label], []).append(word)
    return {label: " ".join(found) for label, found in parts.items()}


def append_tags(records: DataFrame, address: str, models: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Append the 25 labels of each address, tagged by the model that has not seen it.

    Absent parts are '', and so are all parts of a NULL address or without models."""
    shared = records.sparkSession.sparkContext.broadcast(models)  # FOLDS tables of 2**BITS x 25 weights
    schema = pa.struct([(label, pa.string()) for label in LABELS])

    @F.arrow_udf(", ".join(f"{label} string" for label in LABELS))
    def tags(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, folds in batches:
            known: dict[str | None, dict[str, str]] = {None: {}}
            rows = []
            for text, fold in zip(texts.to_pylist(), folds.to_pylist()):
                if text not in known:
                    known[text] = tag_words(text, shared.value[fold]) if fold in shared.value else {}
                rows.append({label: known[text].get(label, "") for label in LABELS})
            yield pa.array(rows, schema)

    tagged = records.withColumn("_tags", tags(F.col(address), fold_of(F.col(address))))
    return tagged.select(*records.columns, *[F.col(f"_tags.{label}").alias(label) for label in LABELS])
