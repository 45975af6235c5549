"""Truth discovery: which of several claimed values is right, and how reliable each source is.

Both questions are answered in turn.  A value's support is the summed reliability of the sources
that claim it, and a source is as reliable as the share of its claims that were chosen.  Items
with one value only are decided from the start and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.session import ensure_checkpoint_dir


def choose_values(claims: DataFrame, max_rounds: int = 20) -> tuple[DataFrame, dict[str, float]]:
    """The chosen value of every item, as (item, value), and the reliability of every source.

    ``claims`` (item, source, value) holds no NULLs and no row twice; ``item`` may be of any type.
    Every source starts with reliability 1.  Equal support (within 1e-9) goes to the smallest value by
    code points.  Rounds end when no choice changes, or after ``max_rounds``.  The table of sources
    is kept on the driver: pass sources that number in the thousands at most."""
    spark = claims.sparkSession
    ensure_checkpoint_dir(spark)
    range_of = claims.groupBy("item").agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    marked = claims.join(range_of, "item").withColumn("open", F.col("least") != F.col("greatest")).drop("least", "greatest").checkpoint()
    totals = marked.groupBy("source").agg(F.count("*").alias("n"), F.count_if(~F.col("open")).alias("sure")).collect()
    disputed = marked.where("open").select("item", "source", "value")
    reliable, before, chosen = {r.source: 1.0 for r in totals}, None, None
    for _ in range(max_rounds):
        weights = spark.createDataFrame(list(reliable.items()), "source string, reliability double")
        support = disputed.join(F.broadcast(weights), "source").groupBy("item", "value").agg(F.sum("reliability").alias("support"))
        best = F.min(F.struct((-F.round("support", 9)).alias("support"), "value"))
        chosen = support.groupBy("item").agg(best["value"].alias("value")).checkpoint()
        choice = chosen.agg(F.sum(F.xxhash64("item", "value").cast("decimal(38,0)"))).first()[0]
        if choice == before:
            break
        before = choice
        right = {r.source: r["count"] for r in disputed.join(chosen, ["item", "value"], "left_semi").groupBy("source").count().collect()}
        reliable = {r.source: (r.sure + right.get(r.source, 0)) / r.n for r in totals}
    decided = marked.where("not open").select("item", "value").distinct()
    return (decided if chosen is None else decided.union(chosen)), reliable
