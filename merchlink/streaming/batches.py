"""Tables that grow by one committed batch at a time.

A batch is written once, as a new attempt folder under ``changes/batch=<id>``; Spark's
``_SUCCESS`` marker commits it, and a batch delivered again after a stop is skipped.
What a write costs follows the size of the batch, never that of the table.  Readers get
all rows of all batches and settle repeats or versions themselves; ``compact`` writes the
settled rows as a new ``base``, which later readers start from.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from merchlink.sources.fs import child_dirs, committed_children

_BATCH = re.compile(r"batch=(\d+)$")


def _batch_dir(table_dir: str, part: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{part}/batch={batch_id:012d}"


def _committed(spark: SparkSession, folder: str) -> dict[int, str]:
    """batch id -> a committed attempt folder of that batch."""
    found = {}
    for batch in child_dirs(spark, folder):
        number, attempts = _BATCH.search(batch), committed_children(spark, batch)
        if number and attempts:
            found[int(number.group(1))] = attempts[0]
    return found


def append_batch(rows: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add a batch, unless an earlier attempt already did."""
    folder = _batch_dir(table_dir, "changes", batch_id)
    if not committed_children(rows.sparkSession, folder):
        rows.write.parquet(f"{folder}/attempt-{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The latest base and the rows of every batch after it."""
    bases = _committed(spark, f"{table_dir}/base")
    through = max(bases, default=-1)
    paths = [bases[through]] if bases else []
    paths += [path for batch, path in sorted(_committed(spark, f"{table_dir}/changes").items()) if batch > through]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_batch_before(spark: SparkSession, batch_id: int, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of the last batch before ``batch_id``, none if it is the first."""
    earlier = {batch: path for batch, path in _committed(spark, f"{table_dir}/changes").items() if batch < batch_id}
    return spark.read.schema(schema).parquet(earlier[max(earlier)]) if earlier else spark.createDataFrame([], schema)


def compact(spark: SparkSession, table_dir: str, schema: StructType, settle: Callable[[DataFrame], DataFrame]) -> None:
    """Write the settled rows of all batches so far as the new base.  Run it between
    streams, as often as reading many batches costs more than writing the table."""
    through = max(_committed(spark, f"{table_dir}/changes"), default=-1)
    if through > max(_committed(spark, f"{table_dir}/base"), default=-1):
        settled = settle(read_batches(spark, table_dir, schema))
        settled.write.parquet(f"{_batch_dir(table_dir, 'base', through)}/attempt-{uuid.uuid4().hex}")


def append_next(rows: DataFrame, table_dir: str) -> None:
    """Add ``rows`` as a new batch after all others, or write nothing if there are none: the way of batch jobs."""
    if not rows.isEmpty():
        spark = rows.sparkSession
        batches = _committed(spark, f"{table_dir}/base").keys() | _committed(spark, f"{table_dir}/changes").keys()
        append_batch(rows, max(batches, default=-1) + 1, table_dir)
