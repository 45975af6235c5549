"""Pivot groups and values chosen by reliability, against plain Python; all rows are made up for the tests."""

import random
from collections import defaultdict

import pytest

from merchlink.operators.pivots import pivot_groups
from merchlink.operators.truth import choose_values
from merchlink.plans.duplicates import build_golden_merchant_values, group_duplicates_without_chains, merge_duplicate_merchants
from merchlink.plans.scoring import likely_duplicate_pairs


def plain_groups(keys, pairs):
    linked = defaultdict(set)
    holders = defaultdict(set)
    for node, key in keys.items():
        if key is not None:
            holders[key].add(node)
    for group in holders.values():
        for node in group:
            linked[node] |= group - {node}
    for a, b in pairs:
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    founder = {}
    for node in sorted(keys, key=lambda n: (-len(linked[n]), n)):
        if node not in founder:
            for member in {node, *linked[node]} - founder.keys():
                founder[member] = node
    return founder


def disagreements(founder, links):
    """Links between groups plus missing links within groups."""
    nodes = sorted(founder)
    return sum((founder[a] == founder[b]) != ((a, b) in links) for i, a in enumerate(nodes) for b in nodes[i + 1 :])


def _pivots(spark, keys, pairs):
    nodes = spark.createDataFrame(list(keys.items()), "node long, key string")
    return {r.node: r.founder for r in pivot_groups(nodes, spark.createDataFrame(pairs, "a long, b long")).collect()}


def test_pivot_groups_equal_the_sequential_order(spark):
    pick = random.Random(7)
    for n_links in (0, 60):
        keys = {i: pick.choice([None, None, "a", "b", f"k{i // 3}"]) for i in range(70)}
        pairs = [(pick.randrange(70), pick.randrange(70)) for _ in range(n_links)]
        pairs = [(a, b) for a, b in pairs if keys[a] is None or keys[a] != keys[b]]
        assert _pivots(spark, keys, pairs) == plain_groups(keys, pairs)


def test_chains_are_cut_at_most_at_three_times_the_least_cost(spark):
    # two full groups joined by one weak link, and a chain of five
    links = {(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6), (10, 11), (11, 12), (12, 13), (13, 14)}
    nodes = sorted({n for link in links for n in link})
    found = _pivots(spark, dict.fromkeys(nodes), sorted(links))

    def partitions(rest, groups):
        if not rest:
            yield {n: min(g) for g in groups for n in g}
            return
        for i in range(len(groups)):
            yield from partitions(rest[1:], [*groups[:i], [*groups[i], rest[0]], *groups[i + 1 :]])
        yield from partitions(rest[1:], [*groups, [rest[0]]])

    least = sum(min(disagreements(p, links) for p in partitions(part, [])) for part in (nodes[:6], nodes[6:]))
    assert disagreements(found, links) <= 3 * least
    assert found[10] != found[14]


def plain_choice(claims, rounds=20):
    reliable, before = {s: 1.0 for _, s, _ in claims}, None
    for _ in range(rounds):
        support = defaultdict(float)
        for item, source, value in claims:
            support[item, value] += reliable[source]
        best = {}
        for (item, value), s in support.items():
            best[item] = min(best.get(item, (1, "")), (-round(s, 9), value))
        chosen = {item: value for item, (_, value) in best.items()}
        if chosen == before:
            break
        before = chosen
        for s in reliable:
            own = [chosen[i] == v for i, t, v in claims if t == s]
            reliable[s] = sum(own) / len(own)
    return chosen, reliable


def test_reliable_sources_win_over_the_majority(spark):
    pick = random.Random(9)
    claims = set()
    for item in range(120):
        for source, errors in (("careful", 0.02), ("good", 0.05), ("poor", 0.7), ("poor2", 0.7), ("poor3", 0.7)):
            if pick.random() < 0.9:
                claims.add((item, source, f"error{pick.randrange(3)}" if pick.random() < errors else f"right{item}"))
    claims = sorted(claims)
    chosen, reliable = choose_values(spark.createDataFrame(claims, "item long, source string, value string"))
    got = {r.item: r.value for r in chosen.collect()}
    assert (got, reliable) == (plain_choice(claims)[0], pytest.approx(plain_choice(claims)[1]))
    majority = plain_choice(claims, rounds=1)[0]
    right = lambda values: sum(v.startswith("right") for v in values.values())
    assert right(got) > right(majority)


def test_no_claims_choose_nothing(spark):
    chosen, reliable = choose_values(spark.createDataFrame([], "item long, source string, value string"))
    assert chosen.count() == 0 and reliable == {}
