"""From raw documents to training shards, in five stages.

Low-quality documents go first, then near duplicates, then documents that repeat benchmark
items; what remains is mixed to the sources' target sizes and cut into shards.  Every
stage works on all that its predecessor kept, and its result is written before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlink.llm import decontamination, jobs, mixing, quality, sharding, simhash
from merchlink.session import ensure_checkpoint_dir, new_output_dir
from merchlink.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that more likely than not are of the lowest grade."""
    ratings = read_table(spark, sf_dir, "labels").select("doc_id", F.expr(jobs.GRADE).alias("grade"))
    model = quality.fit(ratings, docs, n_grades=3)
    graded = quality.grade(docs.withColumn("kept", F.struct(*docs.columns)), model)
    return graded.where(F.col("tail_probability") >= jobs.KEEP_FROM).select("kept.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item, or a shorter item whole."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its target number of words."""
    ensure_checkpoint_dir(spark)
    counted = jobs.with_word_count(docs.select("doc_id", "source", "text"))
    sizes = counted.select("doc_id", "source", "size").checkpoint()
    mix = mixing.fit_mix(sizes, jobs.source_targets(sizes), jobs.MOST_COPIES)
    kept = F.struct(*docs.columns).alias("kept")
    sized = jobs.with_word_count(docs.select("doc_id", "source", "text", kept)).drop("text")
    return (
        mixing.apply_mix(sized, mix, jobs.MOST_COPIES)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("kept.*")
    )


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; every stage's result stays in the work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
