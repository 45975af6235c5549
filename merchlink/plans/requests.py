"""What must still be fetched before the directory can be resolved from stored answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlink.functions.parsing import parse_details_json
from merchlink.functions.text import zip5_of
from merchlink.operators.postal import REQUEST_KEY, postal_requests, request_key
from merchlink.operators.resolve import (
    DEFAULT_TIERS,
    KEY,
    PROFILE,
    current_search_answers,
    digest,
    golden_hit_keys,
    record_match_fields,
    search_digests,
    search_keys,
    with_profile,
)
from merchlink.plans.common import merchant_records, write_and_read_parquet
from merchlink.sources.tables import read_table


def unanswered_postal_checks(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Verification requests that no response, error or not, has the fields of."""
    answered = request_key(responses.select(*REQUEST_KEY)).withColumn("zip5", zip5_of("zip")).drop("zip")
    missing = postal_requests(records).join(answered, answered.columns, "left_anti")
    return missing.select(F.col("request_xml").alias("request"), F.col("n_records").alias("n_rows"))


def unanswered_place_searches(records: DataFrame, golden: DataFrame, results: DataFrame) -> DataFrame:
    """The next search of every record that neither the golden copy nor a stored answer resolves.

    A record goes through its tiers in order and waits at the first one without a readable answer, so the
    later tiers are only looked up for records whose first search was refused.
    Searches and answers meet by digest; only the searches that are still to be sent are written out."""
    fields = record_match_fields(records.select("name", "addr1", "city", "state", "zip", "country"))
    profiles = fields.where("m_name <> ''").groupBy(*[c for c in fields.columns if c.startswith("m_")]).agg(F.count("*").alias("n_rows"))
    open_ = with_profile(profiles.join(golden_hit_keys(golden), ["m_street", "m_city", "m_state", "m_zip5", "m_name"], "left_anti"))
    answers = current_search_answers(results).select(*digest([F.col("search_key")], KEY), F.coalesce("accepted", F.lit(False)).alias("accepted"))
    answers = write_and_read_parquet(answers, "search_answers").hint("merge")

    first = DEFAULT_TIERS[:1]
    asked = search_keys(open_, first).select(*open_.columns, *digest([F.col("search_key")], KEY)).join(answers, [*KEY], "left").drop(*KEY)
    asked = write_and_read_parquet(asked, "first_searches")
    refused = asked.where("not accepted").drop("accepted")
    tried = search_digests(refused).where(F.col("tier") != first[0].tier).join(answers, [*KEY], "left").where("accepted is null or accepted")
    # The lowest bit tells whether the tier was accepted, so one smallest number settles both.
    stops = tried.groupBy(*PROFILE).agg(F.min(F.col("tier") * 2 + F.when(F.col("accepted"), 1).otherwise(0)).alias("_stop"))
    waiting = stops.where(F.col("_stop") % 2 == 0).select(*PROFILE, F.shiftright("_stop", 1).alias("stop"))
    later = search_keys(refused.join(waiting.hint("merge"), [*PROFILE])).where("tier = stop")
    searches = search_keys(asked.where("accepted is null"), first).select("search_key", "n_rows").union(later.select("search_key", "n_rows"))
    return searches.groupBy(F.col("search_key").alias("request")).agg(F.sum("n_rows").alias("n_rows"))


def unanswered_place_details(golden: DataFrame, details: DataFrame) -> DataFrame:
    """Places of the golden copy without any readable detail answer."""
    answered = details.where(parse_details_json("details_json")["parsed"]).select("place_id")
    waiting = golden.where("place_id <> ''").groupBy("place_id").agg(F.count("*").alias("n_rows"))
    return waiting.join(answered, "place_id", "left_anti").select(F.col("place_id").alias("request"), "n_rows")


def list_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests still to be sent to each service, with the number of rows that wait for them."""
    records, golden = merchant_records(spark, data_dir), read_table(spark, data_dir, "golden_copy")
    services = {
        "postal": unanswered_postal_checks(records, read_table(spark, data_dir, "postal_responses")),
        "place_search": unanswered_place_searches(records, golden, read_table(spark, data_dir, "place_search_results")),
        "place_details": unanswered_place_details(golden, read_table(spark, data_dir, "place_details")),
    }
    postal, searches, details = [requests.select(F.lit(name).alias("service"), "request", "n_rows") for name, requests in services.items()]
    return postal.union(searches).union(details)
