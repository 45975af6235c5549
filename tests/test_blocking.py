import os

from pyspark.sql import functions as F

from merchlink.functions.keys import blocking_key
from merchlink.operators.blocking import ROWS_PER_TASK, BlockingPass, blocking_keys, global_positions, neighbourhood_pairs, tasks_for, unordered_pairs
from merchlink.plans import blocking as jobs


def test_key_parts_pad_and_cut(spark):
    df = spark.createDataFrame([("Al", "Boston"), (None, " x"), ("ABCDEFGH", "É")], "name string, city string")
    got = [r.k for r in df.select(blocking_key([("name", 4), ("city", 3)]).alias("k")).collect()]
    assert got == ["alxxbos", "xxxx xx", "abcdéxx"]


def _pairs(spark, keys, window, partitions=None):
    df = spark.createDataFrame([(k, "f", i) for i, k in enumerate(keys)], "k string, source_file string, line_no long")
    keyed = blocking_keys(df, [BlockingPass(1, (("k", 1),), window)], keep=["source_file", "line_no", "k"])
    pos = global_positions(keyed, ["block_key", "source_file", "line_no"], num_partitions=partitions)
    pairs = neighbourhood_pairs(pos, window, carry=["k"])
    return sorted((r.left_k, r.right_k) for r in pairs.collect())


def test_window_three_example(spark):
    assert _pairs(spark, ["d", "b", "a", "c"], 3) == [("a", "b"), ("a", "c"), ("b", "c"), ("b", "d"), ("c", "d")]


def test_pair_count_law_and_partition_independence(spark):
    keys = [chr(ord("a") + (i * 7) % 5) for i in range(40)]  # heavy ties
    one = _pairs(spark, keys, 4, partitions=1)
    many = _pairs(spark, keys, 4, partitions=7)
    assert one == many
    n, w = len(keys), 4
    assert len(one) == (w - 1) * n - w * (w - 1) // 2


def test_unordered_pairs_counts_passes(spark):
    rows = [(1, "f", 1, "f", 2), (2, "f", 2, "f", 1), (2, "f", 3, "f", 1)]
    df = spark.createDataFrame(rows, "pass_no int, left_source_file string, left_line_no long, right_source_file string, right_line_no long")
    got = sorted(tuple(r) for r in unordered_pairs(df, ["source_file", "line_no"]).collect())
    assert got == [("f", 1, "f", 2, 2), ("f", 1, "f", 3, 1)]


def test_unordered_pairs_are_moved_once_over_as_many_tasks_as_they_need(spark):
    df = spark.createDataFrame([(1, "f", 1, "f", 2)], "pass_no int, left_source_file string, left_line_no long, right_source_file string, right_line_no long")
    tasks = tasks_for(spark, 100 * ROWS_PER_TASK)
    assert tasks == 100 and tasks_for(spark, 1) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = unordered_pairs(df, ["source_file", "line_no"], num_tasks=tasks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and ", 100), REPARTITION_BY_NUM" in plan


def test_positions_are_a_permutation(spark, small_dir):
    pos = jobs.global_block_positions(spark, small_dir)
    stats = pos.groupBy("pass_no").agg(F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.countDistinct("pos").alias("d")).collect()
    for r in stats:
        assert r.lo == 1 and r.hi == r.n == r.d


def test_pass_pair_counts_follow_formula(spark, small_dir):
    for r in jobs.pair_count_per_pass(spark, small_dir).collect():
        w = {1: 4, 2: 3}[r.pass_no]
        assert r.n_pairs == (w - 1) * r.n_records - w * (w - 1) // 2
        assert 0 <= r.n_shared <= r.n_pairs


def test_block_profile_consistent(spark, small_dir):
    prof = jobs.block_size_profile(spark, small_dir).orderBy("pass_no", "first_pos").collect()
    by_pass = {}
    for r in prof:
        by_pass.setdefault(r.pass_no, []).append(r)
    for rows in by_pass.values():
        for a, b in zip(rows, rows[1:]):
            assert b.first_pos == a.first_pos + a.n_records


def test_sorted_output_order(spark, small_dir):
    rows = jobs.sort_records_by_block(spark, small_dir).collect()
    keys = [(r.pass_no, r.block_key, r.source_file, r.line_no) for r in rows]
    assert keys == sorted(keys)


def test_no_cartesian_product_in_pair_plan(spark, small_dir):
    plan = jobs.candidate_pairs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert os.path.isdir(small_dir)
