"""Inputs and settings shared by the jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlink.operators.blocking import BlockingPass
from merchlink.session import new_output_dir
from merchlink.sources.tables import read_table, write_parquet

# The two default sorted-neighbourhood passes over merchant records:
# pass 1 keys on 6 characters of the name and 3 of the city (window 4),
# pass 2 on the 5-character zip and 4 characters of the street (window 3).
NAME_CITY_PASS = BlockingPass(1, (("name", 6), ("city", 3)), window=4)
ZIP_STREET_PASS = BlockingPass(2, (("zip", 5), ("addr1", 4)), window=3)
DEFAULT_PASSES = (NAME_CITY_PASS, ZIP_STREET_PASS)

# A merchant record is identified by its delivered file and line.
RECORD_ID = ("source_file", "line_no")


def merchant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_records")


def unique_merchant_records(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Merchant records with whole-row repeats collapsed: one per (source_file, line_no).

    Rows equal in (source_file, line_no) are whole copies, so a plain ``distinct`` over
    the pruned columns collapses them: a hash aggregate that combines map-side, with
    no per-key buffers to sort.
    """
    df = merchant_records(spark, data_dir)
    if cols is not None:
        df = df.select(*dict.fromkeys([*RECORD_ID, *cols]))
    return df.distinct()


def write_and_read_parquet(df: DataFrame, name: str) -> DataFrame:
    """Persist a result as a Parquet folder in the work folder and read it back."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)
