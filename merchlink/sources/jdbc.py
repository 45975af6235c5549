"""Record tables in a relational database, through Spark's JDBC source.

Writes go through ``DataFrame.write.jdbc`` in parallel (one connection per task);
reads are split into ``num_partitions`` ranges of a numeric id column, with the
bounds taken from the table itself, so no single connection reads everything.
The JDBC driver for the database must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "append", batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``; ``mode`` as for ``DataFrameWriter``."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def id_bounds(spark: SparkSession, url: str, table: str, id_col: str, properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """The smallest and largest id, computed by the database (a single-row query)."""
    q = f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    if row is None or row.lo is None:
        return None
    return int(row.lo), int(row.hi)


def read_table_by_id_range(spark: SparkSession, url: str, table: str, id_col: str, num_partitions: int,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range scans over ``id_col``.

    Without any id there are no ranges, and the table is read in one scan."""
    bounds = id_bounds(spark, url, table, id_col, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=id_col,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=properties or {},
    )
