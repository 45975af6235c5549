"""Groups around pivots: duplicates are gathered around a founder that links to each of them.

Connected components join two records through any chain of weak links.  Pivot clustering takes
records in a fixed order; each one not yet in a group founds one with all its free neighbours
(Ailon, Charikar and Newman, 2008).  The same groups come out of parallel rounds: in a
round, every open record that precedes all its open neighbours is a founder, and its neighbours
are settled with it.  Links are given as pairs and as keys that all their holders share, so a
key held by many records needs no pair for every two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.session import ensure_checkpoint_dir


def pivot_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, founder) for every node of ``nodes`` (node, key); NULL keys link nothing.

    ``links`` (a, b) holds node pairs with different keys.  Nodes count by their number of linked
    nodes, most first, then by their own order; each belongs to the first founder it links to."""
    ensure_checkpoint_dir(nodes.sparkSession)
    both = links.where("a <> b").union(links.select("b", "a").where("a <> b")).distinct()
    degrees = both.groupBy("a").agg(F.count("*").alias("n")).withColumnRenamed("a", "node")
    holders = nodes.where("key is not null").groupBy("key").agg((F.count("*") - 1).alias("others"))
    counted = nodes.join(holders, "key", "left").join(degrees, "node", "left")
    n_linked = F.coalesce("n", F.lit(0)) + F.coalesce("others", F.lit(0))
    placed = counted.select("node", "key", F.struct((-n_linked).alias("less"), "node").alias("x")).checkpoint()
    side = lambda name, x: placed.select(F.col("node").alias(name), F.col("x").alias(x))
    edges = both.join(side("a", "x"), "a").join(side("b", "y"), "b").select("x", "y").checkpoint()

    everyone, open_edges, founders = placed.select("x", "key"), edges, None
    open_nodes = everyone
    while True:
        first_linked = open_edges.groupBy("x").agg(F.min("y").alias("linked"))
        first_holder = open_nodes.where("key is not null").groupBy("key").agg(F.min("x").alias("holder"))
        compared = open_nodes.join(first_linked, "x", "left").join(first_holder, "key", "left")
        leads = (F.col("linked").isNull() | (F.col("x") < F.col("linked"))) & (F.col("holder").isNull() | (F.col("x") == F.col("holder")))
        new = compared.where(leads).select("x", "key").checkpoint()
        founders = new if founders is None else founders.union(new)
        settled = open_edges.join(new.select(F.col("x").alias("y")), "y", "left_semi").select("x").union(new.select("x")).distinct()
        open_nodes = open_nodes.join(settled, "x", "left_anti").join(new.where("key is not null").select("key"), "key", "left_anti").checkpoint()
        if open_nodes.isEmpty():
            break
        still = open_nodes.select("x")
        open_edges = open_edges.join(still, "x", "left_semi").join(still.withColumnRenamed("x", "y"), "y", "left_semi").select("x", "y").checkpoint()

    linked = edges.join(founders.select(F.col("x").alias("y")), "y", "left_semi").groupBy("x").agg(F.min("y").alias("linked"))
    holders = founders.where("key is not null").select("key", F.col("x").alias("holder"))
    own = founders.select("x", F.lit(True).alias("founds"))
    found = everyone.join(linked, "x", "left").join(holders, "key", "left").join(own, "x", "left")
    founder = F.when(F.col("founds"), F.col("x")).otherwise(F.least("linked", "holder"))
    return found.select(F.col("x.node").alias("node"), founder["node"].alias("founder"))
