"""Streaming ingest and master maintenance for merchant records.

Both jobs read the record table as a file stream, oldest files first, and append each
micro-batch to a table of batches.  The streaming checkpoint makes a restart resume at the
first batch that was not finished, and a batch delivered twice is written once.

Nothing is dropped for lateness: repeated lines collapse and record versions are chosen when
the table is read, by rules that don't depend on the order of arrival, so a late or stale
delivery lands where it belongs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchlink.operators.master import current_versions
from merchlink.operators.quality import DEFAULT_ROLES, PASS_MESSAGE, validate_records
from merchlink.sources.fs import is_dir
from merchlink.streaming.batches import append_batch, read_batches

VALIDATED_COLUMNS = ("source_file", "line_no", "rec_id", *DEFAULT_ROLES.fields(), "loaded_at", "comments")


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a table folder; a single-file table is streamed from
    its parent folder with a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, source):
        return reader.parquet(source)
    parent, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_until_caught_up(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Feed all input that is there to ``write_batch``, one micro-batch at a time, then end."""
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()


def label_batch(batch: DataFrame) -> DataFrame:
    """The batch's rows cleaned and labelled with the first quality rule they break."""
    return validate_records(batch.select("source_file", "line_no", "rec_id", *DEFAULT_ROLES.fields(), "loaded_at")).select(*VALIDATED_COLUMNS)


def stream_validated_ingest(spark: SparkSession, source: str, schema: StructType, state_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over ``source`` until it has caught up, and return every line ingested so far.

    Passing rows are appended to ``validated`` and the others to ``quarantine`` under
    ``state_dir``, which also holds the stream's progress: call again to continue."""
    passes = F.col("comments") == PASS_MESSAGE

    def write(batch: DataFrame, batch_id: int) -> None:
        labelled = label_batch(batch)
        append_batch(labelled.where(passes), batch_id, f"{state_dir}/validated")
        append_batch(labelled.where(~passes), batch_id, f"{state_dir}/quarantine")

    run_until_caught_up(file_stream(spark, source, schema, max_files_per_trigger), write, f"{state_dir}/progress")
    labelled = label_batch(spark.createDataFrame([], schema)).schema
    ingested = read_batches(spark, f"{state_dir}/validated", labelled).unionByName(read_batches(spark, f"{state_dir}/quarantine", labelled))
    # Rows sharing a file and line are whole copies, so their labelled rows are equal too.
    return ingested.distinct()


def stream_master_upsert(spark: SparkSession, source: str, schema: StructType, state_dir: str, columns: list[str] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the master stream over ``source`` until it has caught up, and return the current version of every record.

    Each micro-batch appends its own current versions to ``master`` under ``state_dir``;
    ``compact(..., current_versions)`` folds them together."""
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    if columns:
        stream = stream.select(*columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(current_versions(batch), batch_id, f"{state_dir}/master")

    run_until_caught_up(stream, write, f"{state_dir}/progress")
    return current_versions(read_batches(spark, f"{state_dir}/master", stream.schema))
