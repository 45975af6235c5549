"""Match probabilities: known parameters come back, and pairs of a table get those of a plain loop."""

import random
from collections import Counter

import numpy as np
import pytest

from merchlink.operators.matching import OUTCOMES, fit_patterns
from merchlink.plans.scoring import MATCH_FIELDS, estimate_match_probabilities


def test_recovers_the_parameters_of_simulated_pairs():
    draw = random.Random(6)
    share, matches = 0.2, [(0.9, 0.07, 0.03), (0.7, 0.2, 0.1), (0.8, 0.1, 0.1), (0.95, 0.03, 0.02)]
    others = [(0.02, 0.08, 0.9), (0.1, 0.2, 0.7), (0.3, 0.1, 0.6), (0.05, 0.05, 0.9)]
    counts = Counter()
    for _ in range(60_000):
        table = matches if draw.random() < share else others
        counts[tuple("missing" if draw.random() < 0.1 else draw.choices(OUTCOMES, p)[0] for p in table)] += 1
    model, found = fit_patterns(list(counts), list(counts.values()))
    assert abs(model.share - share) < 0.01
    assert np.abs(model.matches - matches).max() < 0.03 and np.abs(model.others - others).max() < 0.03
    best = dict(zip(counts, found))
    assert best["same", "same", "same", "same"] > 0.99 and best["different", "different", "different", "different"] < 0.001


def plain_probabilities(pairs):
    """The same rounds pair by pair, in plain Python."""
    p, m, u = 0.1, [dict(zip(OUTCOMES, (0.8, 0.15, 0.05))) for _ in MATCH_FIELDS], [dict(zip(OUTCOMES, (0.05, 0.15, 0.8))) for _ in MATCH_FIELDS]

    def probability(pair):
        yes, no = p, 1 - p
        for i, o in enumerate(pair):
            if o != "missing":
                yes, no = yes * m[i][o], no * u[i][o]
        return yes / (yes + no)

    while True:
        found = [probability(pair) for pair in pairs]
        new_p, change = sum(found) / len(found), 0.0
        for tables, weights in ((m, found), (u, [1 - f for f in found])):
            for i, table in enumerate(tables):
                sums = {o: sum(w for w, pair in zip(weights, pairs) if pair[i] == o) for o in OUTCOMES}
                total = sum(sums.values())
                new = {o: s / total for o, s in sums.items()} if total else table
                change = max(change, *[abs(new[o] - table[o]) for o in OUTCOMES])
                tables[i] = new
        change, p = max(change, abs(new_p - p)), new_p
        if change <= 1e-7:
            return [probability(pair) for pair in pairs]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_of_a_table(spark, data_root, folder):
    rows = estimate_match_probabilities(spark, f"{data_root}/{folder}").collect()
    patterns = [tuple(r[f"{c}_outcome"] for c in MATCH_FIELDS) for r in rows]
    few = Counter(patterns)
    thinned = rows if len(rows) < 6000 else None
    assert len({(r.a_source_file, r.a_line_no, r.b_source_file, r.b_line_no) for r in rows}) == len(rows)
    assert len({(pattern, r.match_probability) for pattern, r in zip(patterns, rows)}) == len(few)
    if thinned:
        assert np.allclose([r.match_probability for r in rows], plain_probabilities(patterns), atol=1e-5)
