import json

from pyspark.sql import functions as F

from merchlink.operators.golden import dedup_by_entity, pivot_components
from merchlink.operators.ids import distinct_ids, fetch_by_ids
from merchlink.operators.resolve import golden_hit_keys, record_match_fields, tier_per_record, tiered_match, tiered_match_stored

PLACE_COLS = (
    "entity_id long, place_id string, place_name string, place_address string, addr_line1 string, city string, "
    "state string, zip5 string, zip4 string, country string, types array<string>, prominence int"
)
EST = ["establishment", "store"]


def _match(spark, recs, places):
    r = spark.createDataFrame(recs, "rid int, name string, addr1 string, city string, state string, zip string, country string")
    p = spark.createDataFrame(places, PLACE_COLS)
    out = tiered_match(record_match_fields(r), p)
    return sorted((x.rid, x.tier, x.rank, x.place_id, x.confidence) for x in out.collect())


def test_first_accepted_tier_and_gate(spark):
    places = [
        (1, "p1", "Joe Deli", "", "1 Main St", "Salem", "VT", "01000", None, "USA", EST, 5),
        (2, "p2", "Joe Deli", "", "9 Oak Ave", "Salem", "VT", "01000", None, "USA", ["premise"], 9),
        (3, "p3", "Ann Cafe", "", "2 Mill Rd", "Clinton", "NY", "01001", None, "USA", EST, 1),
        (4, "p4", "Ann Cafe", "", "7 Park Blvd", "Riverton", "NY", "01002", None, "USA", EST, 1),
    ]
    recs = [
        (1, "JOE DELI", "1 MAIN ST", "SALEM", "VT", "01000", "USA"),      # tier 1
        (2, " joe deli", "5 ELM ST", "SALEM", "VT", "01000", "USA"),      # tier 2 gate fails (p2 ranks first), tier 5.. none; tier 6 same
        (3, "ANN CAFE", "3 X ST", "ELSEWHERE", "NY", "99999", "USA"),     # tier 6: both places, ranks by place id
        (4, "", "1 MAIN ST", "SALEM", "VT", "01000", "USA"),              # empty name never matches
        (5, "ANN CAFE", "2 MILL RD", "CLINTON", "NY", "01001-1234", "CAN"),  # tier 5 (country differs)
    ]
    got = _match(spark, recs, places)
    assert (1, 1, 1, "p1", "95% Confidence") in got
    assert [g for g in got if g[0] == 2] == [(2, None, None, None, "Record not found in Universe")]
    assert [g for g in got if g[0] == 3] == [(3, 6, 1, "p3", "75% Confidence"), (3, 6, 2, "p4", "75% Confidence")]
    assert [g for g in got if g[0] == 4] == [(4, None, None, None, "Record not found in Universe")]
    assert [g for g in got if g[0] == 5] == [(5, 5, 1, "p3", "85% Confidence")]


def _one_record_and_place(spark):
    records = spark.createDataFrame([("Joe Deli", "1 Main St", "Salem", "VT", "01000", "USA")], "name string, addr1 string, city string, state string, zip string, country string")
    places = spark.createDataFrame([(1, "p1", "Joe Deli", "", "1 Main St", "Salem", "VT", "01000", None, "USA", EST, 5)], PLACE_COLS)
    return record_match_fields(records), places


def test_match_sends_only_partition_offsets_to_every_task(spark):
    plan = tiered_match(*_one_record_and_place(spark))._jdf.queryExecution().executedPlan().toString()
    assert all("_part" in line for line in plan.splitlines() if "BroadcastHashJoin" in line)


def test_choosing_tiers_sends_no_table_to_every_task(spark):
    assert "BroadcastHashJoin" not in tier_per_record(*_one_record_and_place(spark))._jdf.queryExecution().executedPlan().toString()


def test_golden_keys_are_not_sent_to_every_task(spark):
    records, _ = _one_record_and_place(spark)
    golden = spark.createDataFrame([(1, "Joe Deli", "", "1 Main St", "Salem", "VT", "01000")], "entity_id long, bus_name string, place_name string, addr_line1 string, city string, state string, zip5 string")
    found = records.join(golden_hit_keys(golden), ["m_street", "m_city", "m_state", "m_zip5", "m_name"])
    assert found.count() == 1 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_stored_searches_meet_records_by_digest(spark):
    records, _ = _one_record_and_place(spark)
    answer = json.dumps({"results": [{"id": str(i), "place_id": f"p{i}", "name": "Joe", "types": EST} for i in (1, 2)], "status": "OK"})
    answers = spark.createDataFrame([("JOE+DELI+VT+USA", None, answer), ("JOE+DELI", None, answer)], "search_key string, fetched_at timestamp, response_json string")
    got = tiered_match_stored(records, answers)
    assert sorted((r.tier, r.rank, r.place_id) for r in got.collect()) == [(6, 1, "p1"), (6, 2, "p2")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin [search_key" not in plan


def test_unresolved_records_have_no_tier(spark):
    records, places = _one_record_and_place(spark)
    others = records.withColumns({"m_name": F.lit("JIM DELI"), "m_orig_name": F.lit("JIM DELI")})
    unnamed = records.withColumns({"m_name": F.lit(""), "m_orig_name": F.lit("")})
    got = tier_per_record(records.union(others).union(others).union(unnamed), places)
    assert sorted((r.m_name, r.tier, r.n_candidates) for r in got.collect()) == [("", None, 0), ("JIM DELI", None, 0), ("JIM DELI", None, 0), ("JOE DELI", 1, 1)]


def test_dedup_keeps_unresolved_rows(spark):
    rows = [(1, 1, "a", "95% Confidence"), (2, 1, "b", "90% Confidence"), (None, None, "c", "x"), (None, None, "c", "x")]
    df = spark.createDataFrame(rows, "rank int, entity_id long, surr_key string, confidence string").withColumn("place_id", F.lit("p"))
    out = dedup_by_entity(df)
    assert out.count() == 3
    assert out.where("entity_id = 1").first().surr_key == "a"
    assert sorted(map(tuple, dedup_by_entity(out).collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_pivot_components(spark):
    comps = [
        ("1", ["street_number"]), ("Main St", ["route"]), ("X", ["locality", "political"]), ("Y", ["sublocality", "political"]),
        ("Old Town", ["neighborhood"]), ("Boul County", ["administrative_area_level_2"]), ("Vermont", ["administrative_area_level_1"]),
        ("United States", ["country"]), ("01000", ["postal_code"]), ("1234", ["postal_code_suffix"]),
    ]
    df = spark.createDataFrame([([{"long_name": n, "short_name": n, "types": t} for n, t in comps],), (None,)],
                               "c array<struct<long_name: string, short_name: string, types: array<string>>>")
    cols = pivot_components(F.col("c"))
    rows = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert tuple(rows[0]) == ("1 Main St", "Old Town", "Y", "Vermont", "United States", "01000")
    assert tuple(rows[1]) == ("", "", "", "", "", "")


def test_id_lists(spark):
    # Made-up reviewer lines for the test.
    lines = spark.createDataFrame([("1,a 2",), ("1,b\t\t007,x",), ("  ",), (",9 x1 99999999999999999999",)], "line string")
    got = {r.id: r.n_mentions for r in distinct_ids(lines).collect()}
    assert got == {"1": 2, "2": 1, "007": 1, "x1": 1, "99999999999999999999": 1}
    recs = spark.createDataFrame([(1, "a"), (1, "a"), (7, "b"), (3, "c")], "rec_id long, v string")
    assert sorted(tuple(r) for r in fetch_by_ids(recs, lines).collect()) == [(1, "a"), (1, "a"), (7, "b")]
