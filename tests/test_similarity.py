import random
import time

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from merchlink.functions import similarity as sim

# (a, b, levenshtein ratio, damerau, osa, standard jaro-winkler, lcs, dice, cosine)
TABLE = [
    ("kitten", "sitting", 0.428571, 3, 3, 0.746032, 4, 0.461538, 0.746203),
    ("MARTHA", "MARHTA", 0.333333, 1, 1, 0.961111, 5, 0.833333, 1.0),
    ("night", "nacht", 0.4, 2, 2, 0.76, 3, 0.6, 0.6),
    ("abc", "abd", 0.333333, 1, 1, 0.822222, 2, 0.666667, 0.666667),
    ("CA", "ABC", 1.0, 2, 3, 0.0, 1, 0.8, 0.816497),
    ("aaaa", "aaaa", 0.0, 0, 0, 1.0, 4, 0.25, 1.0),
    ("", "abc", 1.0, 3, 3, 0.0, 0, 0.0, 0.0),
]


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def damerau_dp(a, b):
    """Plain Lowrance-Wagner table, no shortcuts."""
    la, lb = len(a), len(b)
    if not la or not lb:
        return la + lb
    last, inf = {}, la + lb
    d = [[0] * (lb + 2) for _ in range(la + 2)]
    d[0][0] = inf
    for i in range(la + 1):
        d[i + 1][0], d[i + 1][1] = inf, i
    for j in range(lb + 1):
        d[0][j + 1], d[1][j + 1] = inf, j
    for i in range(1, la + 1):
        db = 0
        for j in range(1, lb + 1):
            i1, j1 = last.get(b[j - 1], 0), db
            cost = 1
            if a[i - 1] == b[j - 1]:
                cost, db = 0, j
            d[i + 1][j + 1] = min(d[i][j] + cost, d[i + 1][j] + 1, d[i][j + 1] + 1, d[i1][j1] + (i - i1 - 1) + 1 + (j - j1 - 1))
        last[a[i - 1]] = i
    return d[la + 1][lb + 1]


def osa_dp(a, b):
    """Plain optimal-string-alignment table, no shortcuts."""
    d = [[i + j if i * j == 0 else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def jaro_winkler_plain(a, b):
    """Every character of a takes the first free equal one of b within reach."""
    reach, free, left, right = max(max(len(a), len(b)) // 2 - 1, 0), list(range(len(b))), [], []
    for i, x in enumerate(a):
        j = next((j for j in free if abs(i - j) <= reach and b[j] == x), None)
        if j is not None:
            free.remove(j)
            left.append(x)
            right.append(j)
    m = len(left)
    if not m:
        return 0.0
    crossed = sum(x != b[j] for x, j in zip(left, sorted(right))) / 2
    jaro = (m / len(a) + m / len(b) + (m - crossed) / m) / 3
    prefix = next((k for k in range(4) if a[k : k + 1] != b[k : k + 1] or k >= len(a)), 4)
    return jaro if jaro <= 0.7 else jaro + prefix * 0.1 * (1 - jaro)


@pytest.mark.parametrize("row", TABLE)
def test_python_kernels(row):
    a, b, _, dl, osa, jw, lcs, _, _ = row
    assert sim.damerau_distance(a, b) == dl
    assert sim.osa_distance(a, b) == osa
    assert sim.jaro_winkler(a, b) == pytest.approx(jw, abs=1e-6)
    assert sim.lcs_length(a, b) == lcs


def test_loose_jaro_winkler_examples():
    assert sim.jaro_winkler_loose("abc", "abc") == pytest.approx(0.99993, abs=1e-9)
    assert sim.jaro_winkler_loose("aaaa", "aaaa") == pytest.approx(1.579882, abs=1e-6)
    assert sim.jaro_winkler_loose("ab", "xy") is None


def test_spark_measures_match_table(spark):
    df = spark.createDataFrame([r[:2] for r in TABLE], "a string, b string")
    got = df.select(
        "a",
        "b",
        sim.levenshtein_ratio("a", "b").alias("lev"),
        sim.damerau("a", "b").alias("dl"),
        sim.osa("a", "b").alias("osa"),
        sim.jaro_winkler_standard("a", "b").alias("jw"),
        sim.lcs("a", "b").alias("lcs"),
        sim.dice_chars("a", "b").alias("dice"),
        sim.cosine_chars("a", "b").alias("cos"),
    ).collect()
    by_pair = {(r.a, r.b): r for r in got}
    for a, b, lev, dl, osa, jw, lcs, dice, cos in TABLE:
        r = by_pair[(a, b)]
        assert r.lev == pytest.approx(lev, abs=1e-6)
        assert (r.dl, r.osa, r.lcs) == (dl, osa, lcs)
        assert r.jw == pytest.approx(jw, abs=1e-6)
        assert r.dice == pytest.approx(dice, abs=1e-6)
        assert r.cos == pytest.approx(cos, abs=1e-6)


def test_empty_and_null_cases(spark):
    df = spark.createDataFrame([("", ""), (None, "x"), ("é", "e"), ("ab", "ba")], "a string, b string")
    rows = df.select(
        sim.levenshtein_ratio("a", "b").alias("lev"),
        sim.dice_chars("a", "b").alias("dice"),
        sim.cosine_chars("a", "b").alias("cos"),
        sim.damerau("a", "b").alias("dl"),
        sim.jaro_winkler_standard("a", "b").alias("jw"),
        sim.lcs("a", "b").alias("lcs"),
    ).collect()
    assert (rows[0].lev, rows[0].dice, rows[0].cos, rows[0].dl, rows[0].jw, rows[0].lcs) == (None, None, 1.0, 0, 0.0, 0)
    assert all(v is None for v in rows[1])
    assert rows[2].lev == 1.0  # one code point differs, whatever its byte length
    assert rows[3].cos == pytest.approx(1.0)  # anagrams


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcA é", max_size=9), st.text(alphabet="abcA é", max_size=9))
def test_distance_order_and_lcs(a, b):
    assert sim.damerau_distance(a, b) == damerau_dp(a, b)
    assert sim.osa_distance(a, b) == osa_dp(a, b)
    assert sim.damerau_distance(a, b) <= sim.osa_distance(a, b) <= levenshtein(a, b)
    assert sim.cosine_counts(a, b) == pytest.approx(sim.cosine_counts(b, a))
    assert sim.lcs_length(a, b) == lcs_dp(a, b)
    assert sim.lcs_length(a, a) == len(a)


def test_measure_lookup():
    assert sim.measure("dameraULeven").name == "DAMERAULEVEN"
    assert sim.measure("nope", default="levenshtein").name == "LEVENSHTEIN"
    with pytest.raises(ValueError):
        sim.measure("nope")
    assert {m.closer for m in sim.MEASURES.values()} == {"lower", "higher"}


def test_spark_levenshtein_matches_plain_dp(spark):
    pairs = [("SUNNYMART", "SUNNY MART"), ("Café", "Cafe"), ("", ""), ("a b", "ab ")]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", F.levenshtein("a", "b").alias("d")).collect()
    for r in rows:
        assert r.d == levenshtein(r.a, r.b)


def test_batches_equal_single_pairs():
    """Made-up texts around the length up to which many pairs are scored at once."""
    draw = random.Random(5)
    text = lambda letters, longest: "".join(draw.choices(letters, k=draw.randint(0, longest)))
    pairs = [(text(letters, n), text(letters, n)) for letters, n in (("ab", 7), ("abcé😀\0", 12), ("abcde", 70)) for _ in range(400)]
    a, b = (pd.Series(side) for side in zip(*pairs, (None, "a"), ("a", None)))
    for kernel, dtype, many in (
        (damerau_dp, "Int32", sim._edit_distances(gaps=True)),
        (osa_dp, "Int32", sim._edit_distances(gaps=False)),
        (lcs_dp, "Int32", sim.lcs_lengths),
        (jaro_winkler_plain, "float64", sim.jaro_winklers),
        (sim.cosine_counts, "float64", sim.cosines_of_counts),
    ):
        got = sim._batch(kernel, dtype, many)(a, b)
        assert got[:-2].tolist() == [kernel(x, y) for x, y in pairs]
        assert got[-2:].isna().all()


def test_edit_distances_of_long_texts_take_few_steps():
    a, b = "ab" * 2000, "ba" * 1500 + "c" * 900
    began = time.process_time()
    assert sim.osa_distance(a, b) >= sim.damerau_distance(a, b) >= 1000
    assert time.process_time() - began < 1.5  # 16 million cells one by one take longer


def test_jaro_winkler_of_long_texts_takes_few_steps():
    a, b = "ab" * 3000, "cb" * 3000
    assert sim.jaro_winkler(a[:200], b[:150]) == jaro_winkler_plain(a[:200], b[:150])
    began = time.process_time()
    assert 0.6 < sim.jaro_winkler(a, b) < 0.7
    assert time.process_time() - began < 0.3  # looking at each place within reach takes longer
