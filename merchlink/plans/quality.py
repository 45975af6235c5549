"""Ingest and data-quality jobs over merchant records and the partner feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlink.functions.text import (
    blank,
    clean_printable,
    join_nonempty,
    normalize_name,
    normalize_street_line,
    surr_key,
    vendor_of,
    zip5_of,
)
from merchlink.operators.dependencies import discover_rules, rule_breakers
from merchlink.operators.quality import DEFAULT_ROLES, mandatory_first, pack_passthrough, validate_records
from merchlink.plans.common import RECORD_ID, merchant_records, unique_merchant_records, write_and_read_parquet
from merchlink.session import new_output_dir
from merchlink.sources.delimited import read_delimited, write_delimited
from merchlink.sources.feed import drop_empty_lines, mark_accepted, parse_feed_lines, read_numbered_lines, strip_junk_lines, trailer_report
from merchlink.sources.tables import read_table

ROLE_FIELDS = list(DEFAULT_ROLES.fields())


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def validated_merchants(records: DataFrame) -> DataFrame:
    """Surrogate key, rec_id, the seven cleaned role fields and the rule label."""
    keyed = records.select(surr_key().alias("surr_key"), "rec_id", *ROLE_FIELDS)
    return validate_records(keyed).select("surr_key", "rec_id", *ROLE_FIELDS, "comments")


def validate_merchant_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant row cleaned and labelled; written with the mandatory columns first."""
    out = validated_merchants(merchant_records(spark, data_dir))
    out = mandatory_first(out, "surr_key", last=["comments"])
    out = write_and_read_parquet(out, "validated_merchants")
    return out.select("surr_key", "rec_id", *ROLE_FIELDS, "comments")


def validation_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per vendor and validation outcome, with the outcome's share of the vendor."""
    recs = merchant_records(spark, data_dir).select("source_file", *ROLE_FIELDS)
    labelled = validate_records(recs).select(vendor_of("source_file").alias("vendor"), "comments")
    counts = labelled.groupBy("vendor", "comments").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy("vendor").agg(F.sum("n_rows").alias("_total"))
    return counts.join(totals, "vendor").select(
        "vendor", "comments", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def clean_printable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and address fields with non-printable and non-ASCII characters removed, trimmed."""
    recs = merchant_records(spark, data_dir)
    return recs.select("source_file", "line_no", "rec_id", *[clean_printable(c).alias(c) for c in ROLE_FIELDS])


def reorder_mandatory_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key and mandatory fields first, the other columns after in table order."""
    recs = merchant_records(spark, data_dir)
    return mandatory_first(recs.withColumn("surr_key", surr_key()), "surr_key")


def pack_passthrough_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload columns packed into one ';'-joined field."""
    recs = merchant_records(spark, data_dir).withColumn("surr_key", surr_key())
    packed = pack_passthrough(recs, ["rec_id", "phone", "category", "full_address", "notes"], out_col="packed")
    return packed.select("surr_key", "packed")


def fold_case_match_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match fields upper-cased (full Unicode case mapping), nothing trimmed."""
    recs = merchant_records(spark, data_dir)
    return recs.select(surr_key().alias("surr_key"), *[F.upper(c).alias(c) for c in ROLE_FIELDS])


def normalize_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business names upper-cased, punctuation, digits and the word CE removed."""
    recs = merchant_records(spark, data_dir)
    return recs.select(surr_key().alias("surr_key"), "name", normalize_name("name").alias("std_name"))


def normalize_street_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both street lines scrubbed and merged with one space."""
    recs = merchant_records(spark, data_dir).select(
        surr_key().alias("surr_key"),
        normalize_street_line("addr1").alias("addr1"),
        normalize_street_line("addr2").alias("addr2"),
    )
    return recs.withColumn("street", join_nonempty(" ", F.col("addr1"), F.col("addr2")))


def normalize_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """zip5 as the first five characters; zip4 (after the first '-') only when there is no zip5."""
    recs = merchant_records(spark, data_dir).select(surr_key().alias("surr_key"), "zip", F.trim(blank("zip")).alias("z"))
    zip5 = zip5_of("z")
    zip4 = F.when((zip5 == "") & (F.instr("z", "-") > 0), F.expr("substring(z, instr(z, '-') + 1)"))
    return recs.select("surr_key", "zip", zip5.alias("zip5"), F.coalesce(zip4, F.lit("")).alias("zip4"))


# Partner feed


def drop_blank_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines without the empty ones."""
    return drop_empty_lines(feed_lines(spark, data_dir))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feed line keyed by file and line number, written as delimited text."""
    keyed = feed_lines(spark, data_dir).select(surr_key().alias("surr_key"), "source_file", "line_no", "line")
    path = new_output_dir(spark, "keyed_feed_lines")
    write_delimited(keyed, path, sep="\t")
    return read_delimited(spark, path, keyed.schema, sep="\t")


def strip_junk_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with each field strictly cleaned, written as delimited text."""
    cleaned = strip_junk_lines(feed_lines(spark, data_dir))
    path = new_output_dir(spark, "clean_feed_lines")
    write_delimited(cleaned, path, sep="\t")
    return read_delimited(spark, path, cleaned.schema, sep="\t")


def parse_partner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine-field partner records; lines that do not fit are written to a quarantine folder."""
    records, quarantine = parse_feed_lines(feed_lines(spark, data_dir))
    quarantine.write.parquet(new_output_dir(spark, "feed_quarantine"))
    return records


def feed_file_trailer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: header, trailer count against body lines, and an ok flag.

    The lines are written in two folders, ``accepted=true`` and ``accepted=false``, so that
    parsing can start from complete files."""
    return check_feed_files(feed_lines(spark, data_dir))[0]


def check_feed_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report on every feed file, and the lines of the accepted ones; rejected lines are written apart."""
    spark = lines.sparkSession
    report = write_and_read_parquet(trailer_report(lines), "feed_file_report")
    checked, path = mark_accepted(lines, report), new_output_dir(spark, "checked_feed_lines")
    checked.write.partitionBy("accepted").parquet(path)
    return report, spark.read.schema(checked.schema).parquet(path).where("accepted").drop("accepted")


def load_partner_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Partner records from a folder of raw text files, keyed by file and line, cleaned and labelled.

    Files whose trailer does not fit are rejected whole; malformed lines of the others are
    written to quarantine with their file and number."""
    _, accepted = check_feed_files(read_numbered_lines(spark, folder))
    records, quarantine = parse_feed_lines(accepted)
    quarantine.write.parquet(new_output_dir(spark, "feed_quarantine"))
    labelled = validate_records(records.select(surr_key().alias("surr_key"), "source_file", "line_no", "id", *ROLE_FIELDS, "phone"))
    return labelled.select("surr_key", "source_file", "line_no", "id", *ROLE_FIELDS, "phone", "comments")


def union_source_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant rows and partner records in one layout, tagged by source."""
    common = ["name", "addr1", "addr2", "city", "state", "zip", "country", "phone"]
    merchants = merchant_records(spark, data_dir).select(
        F.lit("merchant").alias("source"),
        "source_file",
        "line_no",
        F.col("rec_id").cast("string").alias("src_id"),
        *common,
    )
    partners, _ = parse_feed_lines(feed_lines(spark, data_dir))
    partners = partners.select(
        F.lit("partner").alias("source"), "source_file", "line_no", F.col("id").alias("src_id"), *common
    )
    return merchants.unionByName(partners)


def export_delimited_extract(spark: SparkSession, data_dir: str, sep: str = "~", max_files: int = 8) -> DataFrame:
    """Merchant rows written as headerless delimited text (capped file count) and read back."""
    recs = merchant_records(spark, data_dir)
    path = new_output_dir(spark, "merchant_extract")
    write_delimited(recs, path, sep=sep, max_files=max_files, quoted_breaks=True)
    return read_delimited(spark, path, recs.schema, sep=sep, quoted_breaks=True)


RULE_COLUMNS = ("name", "addr1", "addr2", "city", "state", "zip", "country", "phone", "category")


def discover_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which merchant columns determine others in at least 95% of the records, such as zip and state.

    The records that break each rule are written below ``quality_rule_breakers`` in the work folder."""
    records = unique_merchant_records(spark, data_dir, list(RULE_COLUMNS))
    rules, n_rows = discover_rules(records, RULE_COLUMNS)
    rule_breakers(records, list(rules), RECORD_ID).write.parquet(new_output_dir(spark, "quality_rule_breakers"))
    rows = [(",".join(rule.determinant), rule.dependent, broken, broken / n_rows) for rule, broken in rules.items() if n_rows]
    return spark.createDataFrame(rows, "determinant string, dependent string, n_violations long, error double")
