"""The trained address tagger; addresses written here are made up for the tests."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from merchlink.functions.address import LABELS, append_segments
from merchlink.functions.text import surr_key
from merchlink.operators.tagging import address_words, append_tags, fit, right_labels, train_models, viterbi
from merchlink.plans.address import tag_addresses_with_trained_model


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(1)
    for length in (1, 2, 4):
        scores, moves = draw.normal(size=(length, 3)), draw.normal(size=(3, 3))
        value = lambda path: sum(scores[i, x] for i, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        assert tuple(viterbi(scores, moves)) == max(itertools.product(range(3), repeat=length), key=value)


def test_perceptron_learns_what_only_neighbours_tell():
    # the second word's label depends on the first word's label alone
    examples = [(np.array([[1], [9]]), np.array([0, 2])), (np.array([[2], [9]]), np.array([1, 3]))]
    words, moves = fit(examples, epochs=10)
    assert all((viterbi(words[f].sum(axis=1), moves) == right).all() for f, right in examples)


def test_columns_show_the_right_labels():
    columns = {"addr1": "12 N Oak St", "city": "05670", "state": "VT", "zip": "05670-1234"}
    address = "12 N OAK ST Apt 4, 05670, VT 05670"
    labels = right_labels(address, columns, {"OccupancyType": "Apt", "OccupancyIdentifier": "4"})
    assert [w for w, _ in address_words(address)] == ["12", "N", "OAK", "ST", "Apt", "4", "05670", "VT", "05670"]
    assert labels == ["AddressNumber", "StreetNamePreDirectional", "StreetName", "StreetNamePostType", "OccupancyType",
                      "OccupancyIdentifier", "PlaceName", "StateName", "ZipCode"]
    assert right_labels("12 N OAK ST", columns, {}) is None


def test_without_examples_all_parts_are_empty(spark):
    rows = spark.createDataFrame([("1 Oak St, Salem", None, None, None, None), (None, None, None, None, None)], "full_address string, addr1 string, city string, state string, zip string")
    got = append_tags(rows.select("full_address"), "full_address", train_models(rows, "full_address")).collect()
    assert len(got) == 2 and all(r[label] == "" for r in got for label in LABELS)


def _agreement(tagged, records):
    normal = lambda c: F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))
    rows = tagged.join(records, "surr_key")

    def rate(label, column, only=F.lit(True)):
        shown = (normal(column) != "") & normal("full_address").contains(normal(column)) & only
        return F.avg(F.when(shown, (normal(label) == normal(column)).cast("double")))

    without_commas = ~F.col("full_address").contains(",")
    return rows.agg(rate("PlaceName", "city"), rate("StateName", "state"), rate("ZipCode", "zip"), rate("PlaceName", "city", without_commas)).first()


def test_beats_the_rules_on_addresses_not_seen_in_training(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    records = spark.read.parquet(f"{data_dir}/merchant_records.parquet").withColumn("surr_key", surr_key())
    columns = records.select("surr_key", "city", "state", "zip").distinct()
    trained = tag_addresses_with_trained_model(spark, data_dir).cache()
    assert trained.count() == records.count() and trained.columns == ["surr_key", "full_address", *LABELS]
    learned = _agreement(trained, columns)
    ruled = _agreement(append_segments(records.select("surr_key", "full_address"), "full_address"), columns)
    assert min(learned) >= 0.97 and all(a > b for a, b in zip(learned, ruled)), (learned, ruled)
