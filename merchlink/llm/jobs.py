"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Documents are read whole from ``documents.parquet`` (doc_id, text, lang, source), labels
from ``labels.parquet`` (doc_id, quality 0 or 1, toxic 0 or 1), evaluation items from
``benchmark.parquet`` (item_id, text), vectors from ``embeddings.parquet`` and web pages from
``pages.parquet`` (page_id, url, html).
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchlink.llm import decontamination, infilling, language, lines, mixing, neighbours, pages, quality, sharding, simhash, surrogates, toxicity
from merchlink.llm.samples import held_out
from merchlink.sources.tables import read_table

SHARDS = 16
MOST_COPIES = 3
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM = 0.7
KEEP_FROM = 0.5
GRADE = "case when quality = 0 then 0 when quality = 1 then if(toxic = 1, 1, 2) end"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rated = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(rated.where(~held_out("doc_id", 3, 1)), documents)
    return toxicity.score(documents, model, "score").select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 contiguous shards of nearly equal size in bytes."""
    keys = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return sharding.balanced_shards(keys, SHARDS, ["doc_id"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model fitted on four fifths of those with a known one."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit(documents.where(~held_out("doc_id", 5, 0)))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of a benchmark item."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def with_word_count(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words separated by ASCII white space (null text: 0)."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.withColumn("size", F.coalesce(words, F.lit(0)).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, cap: int = MOST_COPIES) -> DataFrame:
    """One row per source with its target: sources in order of name weigh ``weights`` in turn, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight: Column = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    return mixing.targets_by_weight(sources, cap)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives every source its target."""
    mixing.ensure_checkpoint_dir(spark)
    sizes = with_word_count(read_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text").checkpoint()
    mix = mixing.fit_mix(sizes, source_targets(sizes), MOST_COPIES)
    return mixing.apply_mix(sizes, mix, MOST_COPIES).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 unusable, 1 usable but toxic, 2 clean; kept if it likely reaches 1."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, data_dir, "labels").select("doc_id", F.expr(GRADE).alias("grade"))
    model = quality.fit(ratings.where(~held_out("doc_id", 3, 1)), documents, n_grades=3)
    return quality.grade(documents, model).select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= KEEP_FROM).alias("keep"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


SURROGATE_KEY_CONF = "merchlink.surrogate.key"


def surrogate_key(spark: SparkSession) -> str:
    """The secret in ``merchlink.surrogate.key``, or a new random one that is written nowhere."""
    return spark.conf.get(SURROGATE_KEY_CONF, "") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced; surrogates agree between runs of the same ``merchlink.surrogate.key``."""
    key = surrogate_key(spark)
    return surrogates.replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it is cut, and digests of the new and the restored text."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"), seed=1).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("infilling")).alias("output_sha256"),
        digest(infilling.restored()).alias("restored_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other parts of the site's template."""
    found = pages.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
