"""Approximate sizing jobs against exact counts over the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from merchlink.functions.text import vendor_of
from merchlink.operators.blocking import blocking_keys
from merchlink.plans import blocking
from merchlink.plans.common import DEFAULT_PASSES


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_keys_within_five_percent(spark, mid_dir):
    recs = spark.read.parquet(f"{mid_dir}/merchant_records.parquet")
    keyed = blocking_keys(recs.select("source_file", "name", "city", "zip", "addr1"), DEFAULT_PASSES, keep=["source_file"])
    exact = keyed.groupBy("pass_no", vendor_of("source_file").alias("vendor")).agg(
        F.countDistinct("block_key").alias("exact"), F.count("*").alias("rows")
    )
    got = blocking.approx_distinct_blocking_keys(spark, mid_dir).join(exact, ["pass_no", "vendor"])
    rows = got.collect()
    assert rows and all(r.n_rows == r.rows for r in rows)
    assert sum(abs(r.approx_keys - r.exact) <= 0.05 * r.exact for r in rows) >= 0.95 * len(rows)


def test_block_size_quantiles_rank_error(spark, mid_dir):
    sizes = blocking.block_size_profile(spark, mid_dir).collect()
    for q in blocking.approx_block_size_quantiles(spark, mid_dir).collect():
        s = sorted(r.n_records for r in sizes if r.pass_no == q.pass_no)
        assert q.n_blocks == len(s) and q.max_size == s[-1]
        for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            lo = sum(x < v for x in s)
            hi = sum(x <= v for x in s)
            target = p * len(s)
            assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s)
