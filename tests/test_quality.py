from collections import Counter

import pytest
from pyspark.sql import functions as F

from merchlink.functions.text import clean_printable, clean_strict, normalize_name, normalize_street_line
from merchlink.operators.dependencies import PASSES, Rule, count_violations, hashed
from merchlink.operators.quality import PASS_MESSAGE, RULE_MESSAGES, mandatory_first, pack_passthrough, validate_records

COLS = "name string, addr1 string, addr2 string, city string, state string, zip string, country string"
GOOD = ("JOES DELI", "1 MAIN ST", "", "SALEM", "VT", "01000", "USA")


def label(spark, row):
    df = spark.createDataFrame([row], COLS)
    return validate_records(df).first().comments


@pytest.mark.parametrize(
    "change, rule",
    [
        ({"addr2": "1 MAIN ST"}, 1),
        ({"name": "  "}, 2),
        ({"zip": "00000"}, 3),
        ({"zip": ""}, 3),
        ({"city": "#"}, 4),
        ({"name": "12345"}, 5),
        ({"city": "Usa"}, 6),
        ({"city": "01000"}, 7),
        ({"name": "www.joes"}, 8),
        ({"name": "JOES.COM"}, 8),
    ],
)
def test_each_rule(spark, change, rule):
    row = dict(zip(["name", "addr1", "addr2", "city", "state", "zip", "country"], GOOD))
    row.update(change)
    assert label(spark, tuple(row.values())) == RULE_MESSAGES[rule - 1]


def test_rule_order_and_passes(spark):
    assert label(spark, ("", "", "", "SALEM", "VT", "01000", "USA")) == RULE_MESSAGES[0]
    assert label(spark, ("Shop.Com", "1 MAIN ST", "", "B0STON", "VT", "01000", "USA")) == PASS_MESSAGE
    assert label(spark, GOOD) == PASS_MESSAGE
    assert label(spark, ("JOES", "1 MAIN ST", None, "+", "VT", "01000", "USA")) == PASS_MESSAGE


def test_cleaners(spark):
    df = spark.createDataFrame([("A-1 *[Café]",), ("\tx y ",), (None,)], "s string")
    rows = df.select(clean_printable("s").alias("p"), clean_strict("s").alias("q")).collect()
    assert (rows[0].p, rows[0].q) == ("A-1 *[Caf]", "A1 Caf")
    assert rows[1].p == "xy"
    assert rows[2].p is None


def test_name_and_street_scrubs(spark):
    df = spark.createDataFrame([("JOE'S DELI #12", "12345", "NULL"), ("CE ACE CE", "1-A MAIN ST.", "UNIT NULLS")], "n string, a string, b string")
    rows = df.select(
        normalize_name("n").alias("n"), normalize_name("n", keep_ce=True).alias("k"),
        normalize_street_line("a").alias("a"), normalize_street_line("b").alias("b"),
    ).collect()
    assert rows[0].n == "JOES DELI" and rows[0].a == "" and rows[0].b == ""
    assert rows[1].n == "ACE" and rows[1].k == "CE ACE CE"
    assert rows[1].a == "1-A MAIN ST." and rows[1].b == "UNIT NULLS"


def test_layout_helpers(spark):
    df = spark.createDataFrame([(1, "p", None, "k", "N", "A1", "A2", "C", "S", "Z", "US")],
                               "rec_id int, phone string, notes string, surr_key string, " + COLS)
    assert mandatory_first(df, "surr_key").columns[:9] == ["surr_key", "name", "addr1", "addr2", "city", "state", "zip", "country", "rec_id"]
    assert pack_passthrough(df, ["rec_id", "phone", "notes"]).first().id == "1;p;"


def test_validation_job_keeps_every_row(spark, small_dir):
    from merchlink.plans import quality
    from merchlink.sources.tables import read_table

    out = quality.validate_merchant_quality(spark, small_dir)
    assert out.count() == read_table(spark, small_dir, "merchant_records").count()
    bad = out.where(~F.col("name").rlike("^[ -~]*$")).count()
    assert bad == 0


def test_rules_are_counted_by_parts_of_the_determining_values(spark):
    rows = [(i // 2, i // 3, i % 5, None if i % 7 == 0 else "x") for i in range(600)]
    columns = ["a", "b", "c", "d"]
    hashes = hashed(spark.createDataFrame(rows, "a int, b int, c int, d string"), columns)
    rules = [Rule(("a",), "b"), Rule(("b",), "a"), Rule(("a", "c"), "d"), Rule(("c",), "d")]

    def broken(rule):
        seen = {}
        for row in rows:
            seen.setdefault(tuple(row[columns.index(c)] for c in rule.determinant), Counter())[row[columns.index(rule.dependent)]] += 1
        return sum(sum(n.values()) - max(n.values()) for n in seen.values())

    parts = [count_violations(hashes, columns, rules, part) for part in PASSES]
    assert {rule: sum(p[rule] for p in parts) for rule in rules} == {rule: broken(rule) for rule in rules}
