"""Mixing sources to target sizes by entropy balancing.

Among all ways of repeating or thinning documents that give each source its target number
of words, the one that stays closest to taking every document once (in relative entropy)
takes document d at the rate exp(tilt * words(d) / mean), at most ``cap``.  The tilt of
each source is the optimum of a convex dual problem, found by Newton's method.  Rates are
then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlink.llm.joins import join_parameters
from merchlink.session import ensure_checkpoint_dir

STEPS = 1024  # resolution of the rounding threshold
TOLERANCE = 1e-6


def targets_by_weight(sources: DataFrame, cap: float) -> DataFrame:
    """Add ``target``: the total of ``source_size``, shared by ``weight``, at most cap * source_size each.

    What a capped source cannot take goes to the others by weight.  With sources filled in
    the order in which they reach their caps, the common level is the largest of the levels
    at which the open ones alone would take the rest.  ``sources`` has one row per source.
    """
    limit = F.col("source_size") * F.lit(float(cap))
    filled = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(filled), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    )
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(limit, F.col("level") * F.col("weight")))
        .drop("level")
    )


def _rate(cap: float) -> Column:
    """Rate of a document from its size and its source's tilt; empty documents are taken once."""
    return F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.col("size") / F.col("mean_size")))


def fit_tilts(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``mean_size`` and ``tilt``.

    ``sizes`` has one row per document (source, size), ``targets`` one per source (source,
    target, at most cap times its size).  Documents of equal source and size are counted
    once, and every Newton step is an aggregation over those counts.  Steps go on until
    each source is within a millionth of its target; a bracket that always holds the
    solution replaces steps that leave it, so they end.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    totals = counts.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"),
        F.min("size").alias("least_size"),
    )
    reach = F.col("mean_size") / F.col("least_size")
    wanted = F.col("target") / F.col("source_size")
    state = join_parameters(totals, targets.select("source", "target"), "source").select(
        "source", "source_size", "mean_size", "target",
        F.when(wanted >= cap * (1 - TOLERANCE), F.log(F.lit(float(cap))) * reach).otherwise(0.0).alias("tilt"),
        F.when(wanted < 1, F.log(F.greatest(wanted, F.lit(1e-12))) * reach).otherwise(0.0).alias("low"),
        F.when(wanted < 1, 0.0).otherwise(F.log(F.lit(float(cap))) * reach).alias("high"),
        F.lit(False).alias("done"),
    ).checkpoint()
    while state.where("not done").limit(1).count():
        taken = F.col("n") * F.col("size") * _rate(cap)
        growing = F.when(_rate(cap) < cap, taken * F.col("size") / F.col("mean_size")).otherwise(0.0)
        measured = (
            join_parameters(counts, state, "source")
            .groupBy("source", "source_size", "mean_size", "target", "tilt", "low", "high", "done")
            .agg(F.sum(taken).alias("taken"), F.sum(growing).alias("slope"))
        )
        done = (
            F.col("done")
            | (F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target"))
            | (F.col("high") - F.col("low") <= 1e-12 * (1 + F.abs(F.col("tilt"))))
        )
        low = F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("taken") < F.col("target"), F.col("high")).otherwise(F.col("tilt"))
        # Newton's step on the logarithm of the words taken, which is nearly straight in the tilt
        step = F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.nullif(F.col("slope"), F.lit(0.0))
        state = (
            measured.withColumns({"done": done, "low": low, "high": high, "next": F.col("tilt") + step})
            .withColumn(
                "tilt",
                F.when(F.col("done"), F.col("tilt"))
                .when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .select(state.columns)
            .checkpoint()
        )
    return state.select("source", "source_size", "target", "mean_size", "tilt")


def _copies(cap: int, threshold: Column) -> Column:
    """Whole copies: the rate plus a fixed share per document, rounded down at the source's threshold."""
    whole = F.col("whole") - 1 + (F.col("opens") <= threshold).cast("int") + (F.col("opens") + STEPS <= threshold).cast("int")
    return F.greatest(F.lit(0), F.least(F.lit(cap), whole)).cast("int")


def _with_rates(documents: DataFrame, tilts: DataFrame, cap: int) -> DataFrame:
    share = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        join_parameters(documents, tilts, "source", "left")
        .withColumn("rate", F.when(F.col("size") > 0, _rate(cap)).otherwise(1.0))
        .withColumn("shifted", F.col("rate") + share)
        .withColumn("whole", F.floor("shifted"))
        .withColumn("opens", -F.floor((F.col("shifted") - F.col("whole")) * STEPS))
    )


def fit_mix(documents: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Per source: its tilt, and the ``threshold`` at which rounded copies come nearest its target.

    ``documents`` has doc_id, source and size.  Raising the threshold adds copies one
    document after another, in the order of a hash, so the words taken miss the target by
    about a thousandth of the source or one document, whichever is more.
    """
    tilts = fit_tilts(documents.select("source", "size"), targets, cap)
    rated = _with_rates(documents.select("doc_id", "source", "size"), tilts, cap).where("size > 0")
    copies_at = lambda k: F.greatest(F.lit(0), F.least(F.lit(cap), F.col("whole") - 1 + k))
    steps = F.array(
        F.struct(F.lit(-STEPS - 1).alias("threshold"), (copies_at(0) * F.col("size")).alias("words")),
        F.struct(F.col("opens").alias("threshold"), ((copies_at(1) - copies_at(0)) * F.col("size")).alias("words")),
        F.struct((F.col("opens") + STEPS).alias("threshold"), ((copies_at(2) - copies_at(1)) * F.col("size")).alias("words")),
    )
    by_threshold = (
        rated.select("source", "target", F.explode(steps).alias("step"))
        .groupBy("source", "target", F.col("step.threshold").alias("threshold"))
        .agg(F.sum("step.words").alias("words"))
    )
    rising = Window.partitionBy("source", "target").orderBy("threshold")  # at most 2 * STEPS + 2 rows
    best = (
        by_threshold.withColumn("miss", F.abs(F.sum("words").over(rising) - F.col("target")))
        .groupBy("source")
        .agg(F.min_by("threshold", F.struct("miss", F.abs("threshold"), "threshold")).alias("threshold"))
    )
    return join_parameters(tilts, best, "source").checkpoint()


def apply_mix(documents: DataFrame, mix: DataFrame, cap: int) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` (0 to cap) to documents with a ``size``.

    Documents without words are taken once; so is a source that has none.  Each row is
    decided by itself: texts and other columns stay where they are.
    """
    rated = _with_rates(documents, mix, cap)
    return rated.select(
        *documents.columns,
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        "rate",
        F.when(F.col("size") > 0, _copies(cap, F.col("threshold"))).otherwise(1).alias("copies"),
    )
