"""A watch on the delivery stream for records that stay broken.

Each micro-batch continues the spells of failing deliveries that the batches before it left open.  One
grouping and one pass in time order settle all records of the batch together: a clean delivery in
time ends a spell, and every spell whose day the stream has passed is reported, whether or not
its record was delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchlink.operators.quality import PASS_MESSAGE
from merchlink.streaming.batches import append_batch, read_batch_before, read_batches
from merchlink.streaming.ingest import file_stream, label_batch, run_until_caught_up

# What a batch leaves behind: spells that are open or reported by it, clean deliveries at the latest
# time, as failing ones of the same time may follow, and a row with only the latest time itself.
DELIVERY = ("source_file", "line_no", "comments")
SPELLS = (
    "rec_id long, at timestamp, clean boolean, source_file string, line_no long, comments string,"
    " reported boolean, report boolean, open boolean, latest timestamp"
)


def settle_spells(deliveries: DataFrame, before: DataFrame, wait_hours: int) -> DataFrame:
    """What a batch of labelled ``deliveries`` leaves behind, given the same of the batch before it."""
    wait = F.expr(f"INTERVAL {int(wait_hours)} HOURS")
    seen = [deliveries.agg(F.max("loaded_at")).first()[0], before.agg(F.max("latest")).first()[0]]
    latest = max((t for t in seen if t is not None), default=None)
    now = F.lit(latest).cast("timestamp")
    events = deliveries.select(
        "rec_id", F.col("loaded_at").alias("at"), (F.col("comments") == PASS_MESSAGE).alias("clean"), *DELIVERY, F.lit(False).alias("reported")
    ).unionByName(before.where("open").select("rec_id", "at", "clean", *DELIVERY, "reported"))
    # of one time only the clean deliveries count
    times = events.groupBy("rec_id", "at").agg(
        F.bool_or("clean").alias("clean"), F.min(F.struct(*DELIVERY)).alias("first"), F.bool_or("reported").alias("reported")
    )
    in_time = Window.partitionBy("rec_id").orderBy("at")
    placed = times.withColumns({
        "_starts": ~F.col("clean") & F.coalesce(F.lag("clean").over(in_time), F.lit(True)),
        "_corrected": F.min(F.when(F.col("clean"), F.col("at"))).over(in_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    })
    due = F.col("at") + wait
    late = (due < now) & F.coalesce(F.col("_corrected") > due, F.lit(True))
    settled = placed.where(F.col("_starts") | (F.col("clean") & (F.col("at") == now))).select(
        "rec_id", "at", "clean", "first.*",
        (~F.col("clean") & (F.col("reported") | late)).alias("reported"),
        (~F.col("clean") & ~F.col("reported") & late).alias("report"),
        (F.col("clean") | F.col("_corrected").isNull()).alias("open"),
        F.lit(None).cast("timestamp").alias("latest"),
    )
    time_only = deliveries.sparkSession.createDataFrame([(None,) * 9 + (latest,)], SPELLS)
    return settled.where("open or report").unionByName(time_only)


def stream_uncorrected_records(spark: SparkSession, sources: list[str], schema: StructType, state_dir: str, wait_hours: int = 720,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the watch over ``sources`` until it has caught up, and return all reports so far.

    The tables together are one stream of deliveries: files that arrive later hold later
    ``loaded_at``, in any order within the files of one micro-batch.  A spell is reported once, when a
    delivery of any record has been loaded after its ``due_at``.  ``state_dir`` holds the stream's
    progress, open spells and reports: call again to continue."""
    streams = [file_stream(spark, s, schema, max_files_per_trigger) for s in sources]
    stream = streams[0]
    for other in streams[1:]:
        stream = stream.unionByName(other)
    spells = f"{state_dir}/spells"
    kept = spark.createDataFrame([], SPELLS).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_batch_before(batch.sparkSession, batch_id, spells, kept)
        append_batch(settle_spells(label_batch(batch), before, wait_hours), batch_id, spells)

    run_until_caught_up(stream, write, f"{state_dir}/spells_progress")
    return read_batches(spark, spells, kept).where("report").select(
        "rec_id", F.col("at").alias("broken_since"), (F.col("at") + F.expr(f"INTERVAL {int(wait_hours)} HOURS")).alias("due_at"), *DELIVERY
    )
