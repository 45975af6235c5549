"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: any type with an order); component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours
    to its smallest one, then its smaller neighbours to the smallest.  Each step keeps at
    most as many links as there were, and components shrink to stars in a few rounds even
    if they are long chains.  Each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    measure = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("smallest"))
        small = (
            large.join(smallest, "a")
            .select(F.when(F.col("b") == F.col("smallest"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("smallest").alias("b"))
            .distinct()
            .checkpoint()
        )
        found = small.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        links = small
        if found == measure:
            break
        measure = found
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
