import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from merchlink.plans import incremental, quality
from merchlink.sources.tables import read_table
from merchlink.streaming import ingest


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_export_extract_equals_table(spark, small_dir):
    assert _bag(quality.export_delimited_extract(spark, small_dir)) == _bag(read_table(spark, small_dir, "merchant_records"))


def test_incremental_validation_equals_one_run_and_later_calls_find_nothing_new(spark, small_dir):
    recs = read_table(spark, small_dir, "merchant_records")
    state = tempfile.mkdtemp(prefix="incr-")
    first = _bag(incremental.incremental_validate_new_files(spark, small_dir, state))
    assert first == _bag(quality.validated_merchants(recs))
    assert incremental.validate_new_files(spark, recs, state) == 0
    assert _bag(incremental.incremental_validate_new_files(spark, small_dir, state)) == first


def test_incremental_validation_resumes_after_a_stop(spark, small_dir):
    recs = read_table(spark, small_dir, "merchant_records")
    state = tempfile.mkdtemp(prefix="incr-")
    assert incremental.validate_new_files(spark, recs, state, max_files=1) == 1
    # A run that stopped after writing rows but before committing its file list.
    stopped = f"{state}/runs/run-stopped"
    recs.limit(5).select("source_file").distinct().write.parquet(f"{stopped}/todo")
    quality.validated_merchants(recs.limit(5)).write.parquet(f"{stopped}/data")
    while incremental.validate_new_files(spark, recs, state, max_files=1):
        pass
    schema = quality.validated_merchants(recs).schema
    assert _bag(incremental.validated_output(spark, state, schema)) == _bag(quality.validated_merchants(recs))


def _split_input(spark, small_dir, parts=3):
    """The record table split into several files by load time, as a stream source."""
    src = os.path.join(tempfile.mkdtemp(prefix="stream-src-"), "records")
    recs = read_table(spark, small_dir, "merchant_records")
    ranked = recs.withColumn("_b", F.ntile(parts).over(Window.orderBy("loaded_at", "source_file", "line_no")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(src)
    return src, recs


def _folder_bytes(path):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


@pytest.mark.parametrize("fail_after_writing", [False, True])
def test_stream_stopped_between_batches_continues_there(spark, small_dir, monkeypatch, fail_after_writing):
    src, recs = _split_input(spark, small_dir)
    state = tempfile.mkdtemp(prefix="stream-state-")
    write = ingest.append_batch

    def stop_at_second(rows, batch_id, table_dir):
        if batch_id == 1 and not fail_after_writing:
            raise RuntimeError("stopped")
        write(rows, batch_id, table_dir)
        if batch_id == 1:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "append_batch", stop_at_second)
        with pytest.raises(StreamingQueryException):
            ingest.stream_validated_ingest(spark, src, recs.schema, state, max_files_per_trigger=1)
    assert not os.path.exists(f"{state}/quarantine/changes/batch=000000000001")
    expected = _bag(ingest.label_batch(recs).distinct())
    for _ in range(2):  # the second call finds nothing new
        assert _bag(ingest.stream_validated_ingest(spark, src, recs.schema, state, max_files_per_trigger=1)) == expected
    assert len(os.listdir(f"{state}/validated/changes")) == 3
