"""Name-pair scores over the small tables against plain Python measures."""

import pytest

from merchlink.functions import similarity as sim
from merchlink.plans import scoring
from tests.test_similarity import lcs_dp, levenshtein, osa_dp


def lev_ratio(a, b):
    if a is None or b is None or (not a and not b):
        return None
    return levenshtein(a, b) / max(len(a), len(b))


CHECKS = {
    "score_levenshtein": lev_ratio,
    "score_osa": lambda a, b: None if a is None or b is None else osa_dp(a, b),
    "score_lcs": lambda a, b: None if a is None or b is None else lcs_dp(a, b),
    "score_jaro_winkler": lambda a, b: None if a is None or b is None else sim.jaro_winkler(a, b),
}


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_scores(spark, small_dir, name):
    rows = getattr(scoring, name)(spark, small_dir).collect()
    assert rows
    for r in rows:
        want = CHECKS[name](r.a, r.b)
        if want is None:
            assert r.score is None
        else:
            assert r.score == pytest.approx(want, abs=1e-9)
