"""String measures for scoring candidate pairs.

Levenshtein and Dice are built-in Spark expressions and run in the JVM.  The
dynamic-programming measures (Damerau-Levenshtein, optimal string alignment,
Jaro-Winkler and its loose variant, longest common subsequence) and the
character-count cosine have no built-in, so they are Arrow-batched pandas UDFs.  A
table column of the dynamic programs is held as the bits of one number, so a pair takes
a few operations per character instead of per pair of characters.  Strings of up to 64
characters are scored many pairs at a time with numpy, longer ones singly.

All measures compare Unicode code points, case-sensitively.  A NULL input gives
NULL; the empty-string cases follow the table in each function's docstring.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType

from merchlink.functions.text import col_

# Ship this module's kernels inside the UDFs, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chars(c: Column) -> Column:
    """The code points of a string as an array ('' gives [''])."""
    return F.split(c, "")


# ---------------------------------------------------------------- JVM-side measures


def levenshtein_ratio(a: str | Column, b: str | Column) -> Column:
    """Edit distance over the longer length; 0 is identical.  Both empty: NULL; one empty: 1."""
    a, b = col_(a), col_(b)
    return F.try_divide(F.levenshtein(a, b).cast("double"), F.greatest(F.length(a), F.length(b)).cast("double"))


def dice_chars(a: str | Column, b: str | Column) -> Column:
    """2 x distinct characters in both / (len a + len b).  Both empty: NULL; one empty: 0."""
    a, b = col_(a), col_(b)
    shared = F.size(F.array_intersect(chars(a), chars(b)))
    return F.try_divide((2 * shared).cast("double"), (F.length(a) + F.length(b)).cast("double"))


def cosine_chars(a: str | Column, b: str | Column) -> Column:
    """Cosine of character-count vectors.  Both empty: 1; one empty: 0; anagrams: 1.

    Counting characters with nested higher-order functions costs one interpreted
    lambda call per character pair, so this runs as a batch UDF over ``Counter``s."""
    return _cosine_udf(col_(a), col_(b))


# ---------------------------------------------------------------- Python kernels


def strip_common_affix(a: str, b: str) -> tuple[str, str]:
    """Drop the common prefix and suffix; edit distances of the rest are unchanged."""
    n = min(len(a), len(b))
    i = 0
    while i < n and a[i] == b[i]:
        i += 1
    a, b = a[i:], b[i:]
    n -= i
    j = 0
    while j < n and a[-1 - j] == b[-1 - j]:
        j += 1
    return (a[: len(a) - j], b[: len(b) - j]) if j else (a, b)


Bits = TypeVar("Bits", int, np.ndarray)  # bit i stands for character i of a; arrays hold one number per pair


def edit_changes(matches: Iterable[Bits], none: Bits, gaps: bool) -> Iterator[tuple[Bits, Bits]]:
    """For each character of b: the rows of the edit table where the distance rises by one, and where it falls.

    ``matches`` says where in a each character of b stands, ``none`` is zero.  Edits are insertions, deletions,
    substitutions and swaps of neighbours (Hyyro, 2003).  With ``gaps``, characters between the two swapped ones may also be
    deleted from a or inserted from b.  Doing both around one swap never beats plain edits, so either gap is a run:
    of rows that each rise over the one above, or of columns that each rise over the one before."""
    rising, falling = ~none, none  # down the last column
    grown = before = open_swaps = none  # rows above their upper left neighbour; the last matches; rows where a gap in b may end
    for match in matches:
        swaps = (grown & match) << 1
        if gaps:
            swaps = ((((swaps & rising) + rising) ^ rising) | swaps) & before | ((open_swaps & match) << 1)
        else:
            swaps = swaps & before
        level = (((match & rising) + rising) ^ rising) | match | falling | swaps
        more, less = falling | ~(level | rising), level & rising
        yield more, less
        grown, before = ~level, match
        if gaps:
            open_swaps = (open_swaps & more) | (grown & (match >> 1))
        more = (more << 1) | 1
        rising, falling = (less << 1) | ~(level | more), level & more


def character_bits(a: str) -> dict[str, int]:
    """Where each character of ``a`` stands, as bits."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def _edit_distance(a: str, b: str, gaps: bool) -> int:
    a, b = strip_common_affix(a, b)
    if not a or not b:
        return len(a) + len(b)
    masks, last = character_bits(a), len(a) - 1
    changes = edit_changes((masks.get(ch, 0) for ch in b), 0, gaps)
    return len(a) + sum(((more >> last) & 1) - ((less >> last) & 1) for more, less in changes)


def damerau_distance(a: str, b: str) -> int:
    """Unrestricted Damerau-Levenshtein distance (Lowrance and Wagner, 1975)."""
    return _edit_distance(a, b, gaps=True)


def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment distance: adjacent transpositions, no substring edited twice."""
    return _edit_distance(a, b, gaps=False)


def cosine_counts(a: str, b: str) -> float:
    """Cosine of the two strings' character-count vectors (both empty 1, one empty 0)."""
    if not a or not b:
        return 1.0 if not a and not b else 0.0
    ca, cb = Counter(a), Counter(b)
    dot = sum(n * cb.get(ch, 0) for ch, n in ca.items())
    return dot / (math.sqrt(sum(n * n for n in ca.values())) * math.sqrt(sum(n * n for n in cb.values())))


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel (Hyyro, 2004)."""
    if not a or not b:
        return 0
    masks = character_bits(a)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def jaro_winkler(a: str, b: str, prefix_scale: float = 0.1, boost_threshold: float = 0.7, max_prefix: int = 4) -> float:
    """Standard Jaro-Winkler similarity; both empty or no match gives 0."""
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    reach = max(max(la, lb) // 2 - 1, 0)
    masks, used = character_bits(b), 0
    a_hits = []
    for i, ch in enumerate(a):
        first = max(0, i - reach)
        free = masks.get(ch, 0) & ~used & (((1 << (i + reach + 1 - first)) - 1) << first)
        if free:
            used |= free & -free  # the first free one
            a_hits.append(ch)
    m = len(a_hits)
    if m == 0:
        return 0.0
    b_hits = [ch for ch, hit in zip(b, reversed(f"{used:0{lb}b}")) if hit == "1"]
    t = sum(x != y for x, y in zip(a_hits, b_hits)) / 2
    jaro = (m / la + m / lb + (m - t) / m) / 3
    if jaro <= boost_threshold:
        return jaro
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_scale * (1 - jaro)


def jaro_winkler_loose(a: str, b: str) -> float | None:
    """The loose variant: characters may match repeatedly, one transposition flag,
    and every equal position (not only the prefix) adds to the boost.  It can exceed 1.
    No match gives None."""
    if len(b) < len(a):
        a, b = b, a
    la, lb = len(a), len(b)
    reach = max(la, lb) // 2 - 1
    hits_a: list[str] = []
    hits_b: list[str] = []
    if reach >= 0:
        for i, ch in enumerate(a):
            for j in range(max(0, i - reach), min(lb, i + reach + 1)):
                if b[j] == ch:
                    hits_a.append(ch)
                    hits_b.append(b[i])
    m = len(hits_a)
    if m == 0:
        return None
    where: dict[str, list[int]] = {}
    for j, ch in enumerate(hits_b):
        where.setdefault(ch, []).append(j)
    t = 0
    if reach >= 1:
        for i, ch in enumerate(hits_a):
            pos = where.get(ch)
            if not pos:
                continue
            k = bisect_left(pos, i - reach)
            while k < len(pos) and pos[k] <= i + reach:
                if pos[k] != i:
                    t = 1
                    break
                k += 1
            if t:
                break
    s = 0.3333 * (m / la + m / lb + (m - t) / m)
    p = sum(1 for i in range(la) if a[i] == b[i])
    return s + p * 0.1 * (1 - s)


# ---------------------------------------------------------------- many pairs at once

WIDTH = 64  # characters of a string whose places fit the bits of one number
PAIRS = 2048  # scored together, so that their characters stay in the processor's cache


class Texts:
    """Strings of up to ``WIDTH`` characters: their code points, one row each, and lengths."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = np.array(texts, f"U{WIDTH}").view(np.uint32).reshape(len(texts), WIDTH)
        self.lengths = np.array([len(t) for t in texts], np.uint64)
        self.longest = int(self.lengths.max())
        self.places = ~np.uint64(0) >> (WIDTH - self.lengths)  # a bit for every character
        self.width = -(-self.longest // 8) * 8

    def matches(self, other: Texts) -> Iterator[np.ndarray]:
        """For each place in ``other``: where its character stands in these strings, as bits; none past the end."""
        codes = np.ascontiguousarray(self.codes[:, : self.width])
        found = np.zeros((len(codes), 8), np.uint8)
        for j in range(other.longest):
            found[:, : self.width // 8] = np.packbits(codes == other.codes[:, j, None], axis=1, bitorder="little")
            yield np.where(j < other.lengths, found.view("<u8")[:, 0] & self.places, np.uint64(0))


def _edit_distances(gaps: bool) -> Callable[[Texts, Texts], np.ndarray]:
    def distances(a: Texts, b: Texts) -> np.ndarray:
        total, last = a.lengths.astype(np.int64), np.maximum(a.lengths, 1) - 1
        for j, (more, less) in enumerate(edit_changes(a.matches(b), np.zeros_like(a.places), gaps)):
            change = ((more >> last) & 1).astype(np.int64) - ((less >> last) & 1).astype(np.int64)
            total += np.where(j < b.lengths, change, 0)
        return np.where(a.lengths == 0, b.lengths.astype(np.int64), total)

    return distances


def lcs_lengths(a: Texts, b: Texts) -> np.ndarray:
    """``lcs_length`` of every pair."""
    v = a.places
    for match in a.matches(b):
        u = v & match
        v = ((v + u) | (v - u)) & a.places
    return a.lengths.astype(np.int64) - np.bitwise_count(v)


def cosines_of_counts(a: Texts, b: Texts) -> np.ndarray:
    """``cosine_counts`` of every pair."""
    equal = lambda x, y: sum((np.bitwise_count(match).astype(np.int64) for match in x.matches(y)), np.zeros(len(x.codes), np.int64))
    empty = (a.lengths == 0) | (b.lengths == 0)
    norms = np.where(empty, 1.0, np.sqrt(equal(a, a)) * np.sqrt(equal(b, b)))
    return np.where(empty, (a.lengths == b.lengths).astype(float), equal(a, b) / norms)


def jaro_winklers(a: Texts, b: Texts, prefix_scale: float = 0.1, boost_threshold: float = 0.7, max_prefix: int = 4) -> np.ndarray:
    """``jaro_winkler`` of every pair."""
    lowest = lambda bits: bits & (~bits + 1)
    reach = np.maximum(np.maximum(a.lengths, b.lengths) // 2, 1) - 1
    hits_a = hits_b = np.zeros_like(a.places)
    for i, match in enumerate(b.matches(a)):
        near = (~np.uint64(0) >> (WIDTH - np.minimum(i + reach + 1, WIDTH))) & (~np.uint64(0) << (np.maximum(reach, i) - reach))
        hit = lowest(match & near & ~hits_b)
        hits_b = hits_b | hit
        hits_a = hits_a | ((hit != 0).astype(np.uint64) << i)
    m = np.bitwise_count(hits_b).astype(float)
    crossed, rows = np.zeros(len(m)), np.arange(len(m))
    for _ in range(int(m.max())):
        x, y = lowest(hits_a), lowest(hits_b)
        place = lambda bit: np.bitwise_count(bit - (bit != 0))
        crossed += (x != 0) & (a.codes[rows, place(x)] != b.codes[rows, place(y)])
        hits_a, hits_b = hits_a ^ x, hits_b ^ y
    none = m == 0
    la, lb, some = np.maximum(a.lengths, 1).astype(float), np.maximum(b.lengths, 1).astype(float), np.where(none, 1.0, m)
    jaro = np.where(none, 0.0, (m / la + m / lb + (m - crossed / 2) / some) / 3)
    within = np.arange(max_prefix) < np.minimum(a.lengths, b.lengths)[:, None]
    prefix = np.logical_and.accumulate((a.codes[:, :max_prefix] == b.codes[:, :max_prefix]) & within, axis=1).sum(axis=1)
    return np.where(jaro <= boost_threshold, jaro, jaro + prefix * prefix_scale * (1 - jaro))


# ---------------------------------------------------------------- pandas UDF wrappers


def _batch(kernel: Callable[[str, str], object], dtype: str, many: Callable[[Texts, Texts], np.ndarray] | None = None):
    """Score each distinct pair of a batch once: pairs of short strings together by ``many``, if given, others by ``kernel``."""

    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = list(zip(a, b))
        scores: dict[tuple[str, str], object] = dict.fromkeys(pairs)
        short = []
        for pair in scores:
            x, y = pair
            if x is None or y is None:
                continue
            if many and len(x) <= WIDTH and len(y) <= WIDTH:
                short.append(pair)
            else:
                scores[pair] = kernel(x, y)
        short.sort(key=lambda pair: len(pair[0]) + len(pair[1]))  # pairs of like length take as many steps
        for start in range(0, len(short), PAIRS):
            some = short[start : start + PAIRS]
            left, right = zip(*some)
            scores.update(zip(some, many(Texts(left), Texts(right)).tolist()))
        return pd.Series([scores[pair] for pair in pairs], dtype=dtype)

    return run


_damerau_udf = pandas_udf(_batch(damerau_distance, "Int32", _edit_distances(gaps=True)), IntegerType())
_osa_udf = pandas_udf(_batch(osa_distance, "Int32", _edit_distances(gaps=False)), IntegerType())
_lcs_udf = pandas_udf(_batch(lcs_length, "Int32", lcs_lengths), IntegerType())
_jw_udf = pandas_udf(_batch(jaro_winkler, "float64", jaro_winklers), DoubleType())
_cosine_udf = pandas_udf(_batch(cosine_counts, "float64", cosines_of_counts), DoubleType())
_jw_loose_udf = pandas_udf(_batch(jaro_winkler_loose, "float64"), DoubleType())


def damerau(a: str | Column, b: str | Column) -> Column:
    """Unrestricted Damerau-Levenshtein edit count.  Both empty: 0; one empty: the other's length."""
    return _damerau_udf(col_(a), col_(b))


def osa(a: str | Column, b: str | Column) -> Column:
    """Optimal string alignment distance.  Both empty: 0; one empty: the other's length."""
    return _osa_udf(col_(a), col_(b))


def lcs(a: str | Column, b: str | Column) -> Column:
    """Longest common subsequence length.  Empty against anything: 0."""
    return _lcs_udf(col_(a), col_(b))


def jaro_winkler_standard(a: str | Column, b: str | Column) -> Column:
    """Standard Jaro-Winkler (prefix up to 4, scale 0.1, boost above 0.7).  Both empty: 0."""
    return _jw_udf(col_(a), col_(b))


def jaro_winkler_loose_score(a: str | Column, b: str | Column) -> Column:
    """The loose Jaro-Winkler variant; no match gives NULL."""
    return _jw_loose_udf(col_(a), col_(b))


# ---------------------------------------------------------------- measures by name


@dataclass(frozen=True)
class Measure:
    """A named pair measure: its expression, which direction is closer, and whether
    inputs are trimmed of spaces first."""

    name: str
    fn: Callable[[Column, Column], Column]
    closer: str
    trims: bool

    def score(self, a: str | Column, b: str | Column) -> Column:
        a, b = col_(a), col_(b)
        if self.trims:
            a, b = F.trim(a), F.trim(b)
        return self.fn(a, b).cast("double")


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in (
        Measure("LEVENSHTEIN", levenshtein_ratio, "lower", True),
        Measure("DAMERAULEVEN", damerau, "lower", True),
        Measure("JAROWINKLER", jaro_winkler_standard, "higher", False),
        Measure("LONGESTSUB", lcs, "higher", False),
        Measure("DICECOEFF", dice_chars, "higher", True),
        Measure("COSINESIM", cosine_chars, "higher", True),
    )
}


def measure(name: str | Measure, default: str | None = None) -> Measure:
    """Look a measure up by case-insensitive name; a ``Measure`` passes through.

    An unknown name raises, unless ``default`` names a measure to fall back to.
    """
    if isinstance(name, Measure):
        return name
    key = name.strip().upper()
    if key in MEASURES:
        return MEASURES[key]
    if default is not None:
        return MEASURES[default.strip().upper()]
    raise ValueError(f"unknown measure {name!r}; known: {', '.join(MEASURES)}")
