"""Reports of records that stay broken; all deliveries are made up for the test."""

from datetime import datetime, timedelta

from merchlink.session import new_output_dir
from merchlink.streaming import uncorrected
from merchlink.streaming.uncorrected import stream_uncorrected_records

SCHEMA = "source_file string, line_no long, rec_id long, name string, addr1 string, addr2 string, city string, state string, zip string, country string, loaded_at timestamp"
START = datetime(2024, 1, 1)


def delivery(rec_id, day, good, line=1):
    return (f"f{day}", line, rec_id, "Oak Cafe" if good else "", "1 Oak St", "", "Salem", "VT", "05001", "US", START + timedelta(days=day))


def test_reports_survive_stops_and_come_once(spark):
    batches = [
        [delivery(1, 0, False, 2), delivery(1, 0, False, 1), delivery(2, 0, False), delivery(3, 0, False), delivery(4, 0, True), delivery(5, 0, False)],
        [delivery(2, 30, True), delivery(1, 20, False), delivery(4, 20, False), delivery(5, 10, True), delivery(5, 10, False)],  # 2: just in time
        [delivery(9, 31, True)],  # another record's delivery shows that day 30 has passed
        [delivery(3, 60, True), delivery(3, 61, False), delivery(1, 62, False)],
        [delivery(9, 100, True)],
    ]
    want_after = [set(), set(), {(1, 0, 1), (3, 0, 1)}, {(1, 0, 1), (3, 0, 1), (4, 20, 1)}, {(1, 0, 1), (3, 0, 1), (4, 20, 1), (3, 61, 1)}]
    source, state = new_output_dir(spark, "deliveries"), new_output_dir(spark, "uncorrected")
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows, want in zip(batches, want_after):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # starting again without new files changes nothing
            got = stream_uncorrected_records(spark, [source], schema, state).collect()
            assert len(got) == len(want) and {(r.rec_id, (r.broken_since - START).days, r.line_no) for r in got} == want
    assert all(r.due_at - r.broken_since == timedelta(days=30) and r.comments == "Business name should be present" for r in got)


def test_records_of_a_batch_are_settled_together(spark):
    """No Python call for each record: many records take one pass of the engine."""
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = spark.createDataFrame([delivery(i, 0, i % 2 == 0) for i in range(1, 41)] + [delivery(99, 40, True)], schema)
    left = uncorrected.settle_spells(uncorrected.label_batch(rows), spark.createDataFrame([], uncorrected.SPELLS), 720)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "TransformWithState" not in plan
    assert sorted(r.rec_id for r in left.where("report").collect()) == list(range(1, 41, 2))
