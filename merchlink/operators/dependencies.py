"""Discovery of approximate functional dependencies: which columns determine others.

A rule X -> Y is broken by the rows outside the most frequent Y of each X.  All rules of a level
are counted together, in a pass that groups rows by (rule, X, Y).  Passes take a part of the values
of X each, with all their rows.  Their counts add up, so a rule that is broken too often within the first
parts is settled without the rest, and no row is moved twice for a rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.session import ensure_checkpoint_dir

N_PARTS = 16
PASSES = (range(0, 1), range(1, 2), range(2, 4), range(4, 8), range(8, N_PARTS))  # parts that are counted together


@dataclass(frozen=True)
class Rule:
    determinant: tuple[str, ...]
    dependent: str


def hashed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One array of hashes for each row, in order of ``columns``."""
    return rows.select(F.array(*[F.xxhash64(marked(c)) for c in columns]).alias("values"))


def _grouped(rows: DataFrame, columns: Sequence[str], rules: Sequence[Rule], parts: range) -> DataFrame:
    """(rule, x, y, n): how many rows of each rule's determinant value x have dependent value y, as hashes; x of ``parts`` only."""
    place = {c: i for i, c in enumerate(columns)}
    entries = [(i, place[r.determinant[0]], place[r.determinant[-1]], place[r.dependent]) for i, r in enumerate(rules)]
    table = rows.sparkSession.createDataFrame(entries, "rule int, first int, last int, dependent int")
    each = rows.crossJoin(F.broadcast(table))  # at most a few hundred rules for each row
    value = lambda c: F.get("values", F.col(c))
    hashes = each.select("rule", F.xxhash64(value("first"), value("last")).alias("x"), value("dependent").alias("y"))
    return hashes.where(F.pmod("x", F.lit(N_PARTS)).between(parts[0], parts[-1])).groupBy("rule", "x", "y").agg(F.count("*").alias("n"))


def marked(column: str) -> Column:
    """A value with whether it is NULL, so that NULL equals NULL and nothing else."""
    return F.struct(F.col(column).isNull(), F.col(column))


def count_violations(rows: DataFrame, columns: Sequence[str], rules: Sequence[Rule], parts: range = range(N_PARTS)) -> dict[Rule, int]:
    """The smallest number of rows whose removal makes each rule hold; ``rows`` as from ``hashed``.

    With fewer ``parts`` only so many sixteenths of the determining values are looked at."""
    if not rules:
        return {}
    broken = _grouped(rows, columns, rules, parts).groupBy("rule", "x").agg((F.sum("n") - F.max("n")).alias("broken"))
    counted = {r.rule: r.broken for r in broken.groupBy("rule").agg(F.sum("broken").alias("broken")).collect()}
    return {rule: counted.get(i, 0) for i, rule in enumerate(rules)}


def discover_rules(rows: DataFrame, columns: Sequence[str], max_error: float = 0.05) -> tuple[dict[Rule, int], int]:
    """Rules with one or two determining columns that at most ``max_error`` of the rows break, with
    their violations, and the number of rows.  Two columns are left out where one of them suffices."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = hashed(rows, columns).checkpoint()
    n_rows = rows.count()
    found: dict[Rule, int] = {}
    for size in (1, 2):
        rules = [
            Rule(x, y) for x in combinations(columns, size) for y in columns
            if y not in x and not any(Rule((one,), y) in found for one in x)
        ]
        broken = dict.fromkeys(rules, 0)
        for parts in PASSES:
            counted = count_violations(rows, columns, list(broken), parts)
            broken = {rule: n + counted[rule] for rule, n in broken.items() if n + counted[rule] <= max_error * n_rows}
        found |= broken
    return found, n_rows


def rule_breakers(rows: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """The rows outside the most frequent dependent value (ties: by hash): determinant, dependent, the
    ``keep`` columns, the determining values and the value found."""
    entry = lambda r: F.struct(
        F.lit(",".join(r.determinant)).alias("determinant"), F.lit(r.dependent).alias("dependent"),
        F.array(*[F.col(c).cast("string") for c in r.determinant]).alias("determining_values"), F.col(r.dependent).cast("string").alias("value"),
        F.xxhash64(*map(marked, r.determinant)).alias("x"), F.xxhash64(marked(r.dependent)).alias("y"),
    )
    entries = F.array(*map(entry, rules)) if rules else F.array(entry(Rule((rows.columns[0],), rows.columns[0])))
    each = rows.select(*keep, F.explode(entries).alias("e")).select(*keep, "e.*").where(F.lit(bool(rules)))
    usual = (
        each.groupBy("determinant", "dependent", "x", "y").agg(F.count("*").alias("n"))
        .groupBy("determinant", "dependent", "x").agg(F.max_by("y", F.struct("n", "y")).alias("usual"), F.count("*").alias("n_values")).where("n_values > 1")
    )
    broken = each.join(usual, ["determinant", "dependent", "x"]).where("y <> usual")
    return broken.select("determinant", "dependent", *keep, "determining_values", "value")
