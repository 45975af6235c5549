"""Chain names with typing errors, against a plain comparison of all names and chains."""

import random

import pytest
from pyspark.sql import functions as F
from merchlink.operators.misspellings import misspelled_entries


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(names, chains):
    found = {}
    for chain in {" ".join(c.split()) for c in chains} - {""}:
        k, most = len(chain.split()), min(len(chain) // 4, 2)
        for name in names:
            words = name.split()
            runs = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)]
            near = [edits(r, chain) if abs(len(r) - len(chain)) <= 2 and len(set(chain) - set(r)) <= 2 else 9 for r in runs]
            if near and 0 < min(near) <= most:
                found[name, chain] = min(near)
    return found


def test_random_errors_are_found(spark):
    pick = random.Random(4)
    chains = ["".join(pick.choices("ABÜ", k=pick.randint(1, 12))) + pick.choice(["", " MART", " AB C"]) for _ in range(40)] + ["  SPACED   OUT ", ""]
    names = set()
    for _ in range(400):
        text = list(pick.choice(chains))
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(text) + 1)
            text[at : at + pick.randint(0, 1)] = pick.choice(["", "A", "X", "B"])
        names.add(pick.choice(["", "THE "]) + "".join(text) + pick.choice(["", " INC"]))
    table = lambda rows, c: spark.createDataFrame([(r,) for r in sorted(rows)], f"{c} string")
    got = {(r.name, r.entry): r.distance for r in misspelled_entries(table(names, "name"), table(chains, "entry")).collect()}
    assert got == plain(names, chains) and len(got) > 100
