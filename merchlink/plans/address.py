"""Free-text address segmentation over the merchant table, by rules and by a trained tagger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlink.functions.address import append_segments
from merchlink.functions.text import surr_key
from merchlink.operators.tagging import COLUMNS, append_tags, train_models
from merchlink.plans.common import merchant_records


def segment_free_text_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant row with the 25 labelled parts of its one-line address appended."""
    return append_segments(merchant_records(spark, data_dir), "full_address")


def tag_addresses_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same 25 parts by a tagger that learned them from merchants whose columns show the parts.

    Two models are trained, each on one half of the different addresses, and tag the other half."""
    records = merchant_records(spark, data_dir)
    models = train_models(records.select("full_address", *COLUMNS), "full_address")
    return append_tags(records.select(surr_key().alias("surr_key"), "full_address"), "full_address", models)
