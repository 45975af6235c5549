"""Removal of near duplicates with repeated rows and ids; all texts are made up for the tests."""

from merchlink.llm import simhash


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(40)) for w in ("ka", "lo", "mi"))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(got, key=lambda r: r[1]) == [(1, a), (2, b), (None, c)]
