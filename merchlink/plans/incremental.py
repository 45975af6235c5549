"""Restartable jobs: incremental validation of new files and the streaming jobs.

Each keeps its state in a lasting folder, by default one per job and data folder under the
session's work folder.  A later call continues from there: it takes only new input and
returns everything taken so far.  A run that is stopped part-way leaves only uncommitted
attempts behind, which later runs ignore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from merchlink.functions.text import surr_key
from merchlink.operators.quality import DEFAULT_ROLES, validate_records
from merchlink.plans.common import merchant_records
from merchlink.session import job_state_dir
from merchlink.sources.fs import child_dirs, is_committed
from merchlink.sources.tables import table_path
from merchlink.streaming.ingest import stream_master_upsert, stream_validated_ingest
from merchlink.streaming.uncorrected import stream_uncorrected_records

VALIDATED = ("surr_key", "rec_id", *DEFAULT_ROLES.fields(), "comments")


def _finished_runs(spark: SparkSession, state_dir: str) -> list[str]:
    return [run for run in child_dirs(spark, f"{state_dir}/runs") if is_committed(spark, f"{run}/files")]


def processed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    runs = _finished_runs(spark, state_dir)
    schema = "source_file string"
    return spark.read.schema(schema).parquet(*[f"{run}/files" for run in runs]) if runs else spark.createDataFrame([], schema)


def validated_output(spark: SparkSession, state_dir: str, schema: StructType) -> DataFrame:
    runs = _finished_runs(spark, state_dir)
    return spark.read.schema(schema).parquet(*[f"{run}/data" for run in runs]) if runs else spark.createDataFrame([], schema)


def labelled_records(records: DataFrame) -> DataFrame:
    return validate_records(records.select(surr_key().alias("surr_key"), "rec_id", *DEFAULT_ROLES.fields())).select(*VALIDATED)


def validate_new_files(spark: SparkSession, records: DataFrame, state_dir: str, max_files: int | None = None) -> int:
    """One run: label every row of all files not yet processed (or of ``max_files`` of them,
    smallest names first) and commit them.  Returns how many files the run took.

    The run writes its rows first and its file list second; the list's ``_SUCCESS``
    marker commits both, so a stop at any point leaves the files unprocessed."""
    done = processed_files(spark, state_dir).withColumnRenamed("source_file", "done")
    files = records.select("source_file").distinct()
    files = files.join(done, files["source_file"].eqNullSafe(done["done"]), "left_anti")
    if max_files is not None:
        files = files.orderBy("source_file").limit(max_files)
    run = f"{state_dir}/runs/run-{uuid.uuid4().hex}"
    files.write.parquet(f"{run}/todo")
    todo = spark.read.parquet(f"{run}/todo").withColumnRenamed("source_file", "todo")
    n = todo.count()
    if n:
        new = records.join(todo, records["source_file"].eqNullSafe(todo["todo"]), "left_semi")
        labelled_records(new).write.parquet(f"{run}/data")
        todo.withColumnRenamed("todo", "source_file").write.parquet(f"{run}/files")
    return n


def incremental_validate_new_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Validate the vendor files that no earlier call has taken, all in one run; the result
    holds the rows of every finished run."""
    records = merchant_records(spark, data_dir)
    state_dir = state_dir or job_state_dir(spark, "incremental_validation", data_dir)
    validate_new_files(spark, records, state_dir)
    return validated_output(spark, state_dir, labelled_records(records).schema)


def stream_ingest_merchant_records(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merchant records ingested as a stream: rows labelled and appended to a validated
    table (failing rows to quarantine), repeated lines kept once."""
    source = table_path(data_dir, "merchant_records")
    state_dir = state_dir or job_state_dir(spark, "stream_ingest", data_dir)
    return stream_validated_ingest(spark, source, spark.read.parquet(source).schema, state_dir)


MASTER_COLUMNS = ("rec_id", "source_file", "line_no", "name", "addr1", "addr2", "city", "state", "zip", "country", "phone", "updated_at", "loaded_at")


def stream_upsert_merchant_master(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The merchant master kept current from the record stream, one micro-batch at a time."""
    source = table_path(data_dir, "merchant_records")
    state_dir = state_dir or job_state_dir(spark, "stream_master", data_dir)
    return stream_master_upsert(spark, source, spark.read.parquet(source).schema, state_dir, columns=list(MASTER_COLUMNS))


def stream_report_uncorrected_records(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Failing merchant records that no later delivery corrects within 30 days, reported as the stream passes that day."""
    sources = [table_path(data_dir, table) for table in ("merchant_records", "merchant_corrections")]
    state_dir = state_dir or job_state_dir(spark, "uncorrected_records", data_dir)
    return stream_uncorrected_records(spark, sources, spark.read.parquet(sources[0]).schema, state_dir)
