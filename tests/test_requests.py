import json

from merchlink.operators.resolve import record_match_fields, search_keys
from merchlink.plans import requests


def test_records_wait_at_their_first_unanswered_tier(spark):
    # Made-up records: one in the golden copy, one blank, two that wait for the same search.
    records = spark.createDataFrame(
        [("Acme", "1 Oak St", None, "Salem", "VT", "01000-1", "USA"), (" ", "", "", "", "", "", ""),
         ("Zen", "2 Elm St", "", "Salem", "VT", "01000", "USA"), ("zen", "2 elm st", None, "SALEM", "VT", "010009", "USA")],
        "name string, addr1 string, addr2 string, city string, state string, zip string, country string",
    )
    golden = spark.createDataFrame(
        [(7, "p7", "ACME", "x", "1 OAK ST", "SALEM", "VT", "01000"), (None, "", "ZEN", "x", "2 ELM ST", "SALEM", "VT", "01000"),
         (8, "p8", "A", "B", "", "", "", ""), (8, "p8", "A", "C", "", "", "", "")],
        "entity_id long, place_id string, bus_name string, place_name string, addr_line1 string, city string, state string, zip5 string",
    )
    refused = json.dumps({"results": [], "status": "ZERO_RESULTS"})
    first_key = "ZEN+2+ELM+ST+SALEM+VT+01000++USA"
    answers = "search_key string, fetched_at timestamp, response_json string"

    def searches(rows):
        found = requests.unanswered_place_searches(records, golden, spark.createDataFrame([(k, None, t) for k, t in rows], answers))
        return [tuple(r) for r in found.collect()]

    assert searches([]) == [(first_key, 2)]
    assert searches([(first_key, "broken")]) == [(first_key, 2)]
    assert searches([(first_key, refused)]) == [("ZEN+SALEM+VT+01000++USA", 2)]
    found = json.dumps({"results": [{"id": "1", "place_id": "p", "name": "Zen", "types": ["establishment"]}], "status": "OK"})
    assert searches([(first_key, found)]) == []

    details = spark.createDataFrame([("p7", json.dumps({"result": {"address_components": []}, "status": "OK"})), ("p8", "{")], "place_id string, details_json string")
    assert [tuple(r) for r in requests.unanswered_place_details(golden, details).collect()] == [("p8", 2)]

    responses = spark.createDataFrame([("ZEN", "2 ELM ST", "", "salem", "VT", "01000-77")], "name string, addr1 string, addr2 string, city string, state string, zip string")
    waiting = requests.unanswered_postal_checks(records, responses).collect()
    assert sorted(r.n_rows for r in waiting) == [1, 1] and any("<FirmName>ACME</FirmName>" in r.request for r in waiting)


def test_later_searches_are_looked_up_after_a_refusal(spark):
    # Made-up records: one delivered twice, one with only a name.
    records = spark.createDataFrame(
        [("Zen", "2 Elm St", "Salem", "VT", "01000", "USA"), ("ZEN ", "2 elm st", "Salem", "VT", "01000", "USA"), ("Zen", None, None, None, None, None)],
        "name string, addr1 string, city string, state string, zip string, country string",
    )
    golden = spark.createDataFrame([], "entity_id long, place_id string, bus_name string, place_name string, addr_line1 string, city string, state string, zip5 string")
    keyed = search_keys(record_match_fields(records.limit(1))).orderBy("tier").collect()
    keys = list(dict.fromkeys(r.search_key for r in keyed))  # tier 9 asks the same as tier 1
    assert len(keys) == 9
    bare = list(dict.fromkeys(r.search_key for r in search_keys(record_match_fields(records.where("city is null"))).orderBy("tier").collect()))
    refused = json.dumps({"results": [], "status": "ZERO_RESULTS"})
    found = json.dumps({"results": [{"id": "1", "place_id": "p", "name": "Zen", "types": ["establishment"]}], "status": "OK"})

    def searches(answers):
        results = spark.createDataFrame([(k, None, t) for k, t in answers.items()], "search_key string, fetched_at timestamp, response_json string")
        frame = requests.unanswered_place_searches(records, golden, results)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "FileScan parquet" in plan and "ExistingRDD" not in plan  # records are grouped and looked up once
        return sorted(tuple(r) for r in frame.collect())

    all_bare = dict.fromkeys(bare, refused)
    assert searches({}) == sorted([(keys[0], 2), (bare[0], 1)])
    assert searches(all_bare | dict.fromkeys(keys[:4], refused)) == [(keys[4], 2)]
    assert searches(all_bare | dict.fromkeys(keys[:4], refused) | {keys[4]: found}) == []
    assert searches(all_bare | dict.fromkeys(keys, refused)) == []
