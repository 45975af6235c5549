"""Removing lines that repeat earlier ones, exactly or nearly, across all documents.

A line is the set of its word shingles.  Two lines with a Jaccard similarity of at least t
must share one of the first n - ceil(t * n) + 1 shingles of each, whatever the common order
they are listed in.  Listed from rare to frequent, those prefixes seldom meet by chance.

A shingle is held as a number whose natural order is that common order: its upper bits rank
one of 2**BITS buckets of shingles by frequency, the others tell apart the shingles of a bucket.
Frequencies are counted over all documents, in a pass of its own: written shingles would take more room than the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.llm.joins import join_few, with_keys
from merchlink.plans.common import write_and_read_parquet

BITS = 14
OFTEN = 1000  # a set of shingles that more than one in so many lines has is joined without moving its lines
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
IN_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _lines(documents: DataFrame) -> DataFrame:
    """Every line of ``documents`` with its other columns, and ``line_no`` from 0."""
    others = [c for c in documents.columns if c != "text"]
    return documents.select(*others, F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))


def _with_shingles(lines: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``line`` by the hashes of its ``shingles``; lines without words go.

    A line of fewer words is one shingle: hashing skips the missing ones.  Filters stay on
    ``line``, and arrays are unpacked with the outer form, which infers none: a filter on an
    array would have Spark compute it once more, and words once for every shingle.
    """
    lines = lines.where(F.col("line").rlike(IN_WORDS))
    words = F.array_remove(F.split(F.lower("line"), BETWEEN_WORDS), "")
    lines = lines.withColumn("words", F.transform(words, lambda word: F.xxhash64(word))).drop("line")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(shingle_words)])
    return lines.withColumn("shingles", F.transform(starts, shingle)).drop("words")


def _bucket(shingle: Column) -> Column:
    return shingle.bitwiseAND((1 << BITS) - 1).cast("int")


def _bucket_ranks(shingled: DataFrame) -> Column:
    """The place of each bucket among all when ordered by how many ``shingles`` it has, as upper bits: 2**BITS numbers."""
    shingles = shingled.select(F.explode_outer("shingles").alias("shingle"))
    counted = {r.bucket: r.n for r in shingles.groupBy(_bucket(F.col("shingle")).alias("bucket")).agg(F.count("*").alias("n")).collect()}
    ranks = [0] * (1 << BITS)
    for rank, bucket in enumerate(sorted(range(1 << BITS), key=lambda b: (counted.get(b, 0), b))):
        ranks[bucket] = rank << (63 - BITS)
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def _with_sets(lines: DataFrame, ranks: Column) -> DataFrame:
    """Make ``shingles`` distinct and order them from rare to frequent; ``line_set`` identifies them."""
    ordered = lambda s: F.get(ranks, _bucket(s)).bitwiseOR(F.shiftrightunsigned(s, BITS + 1))
    lines = lines.withColumn("shingles", F.array_distinct(F.sort_array(F.transform("shingles", ordered))))
    return lines.withColumn("line_set", F.xxhash64("shingles"))


def _similar(pairs: DataFrame, documents: DataFrame, ranks: Column, threshold: float, shingle_words: int) -> DataFrame:
    """The ``line_set`` of each later line in ``pairs`` (later, earlier) whose exact similarity reaches the threshold."""
    pairs = write_and_read_parquet(pairs.distinct(), "line-pairs")
    wanted = pairs.select("later.*").union(pairs.select("earlier.*")).groupBy("doc_key").agg(F.collect_set("line_no").alias("wanted"))
    wanted = write_and_read_parquet(wanted, "wanted-lines")
    texts = join_few(documents.select("doc_key", "text"), wanted, "doc_key", values=F.size("wanted"))
    lines = _lines(texts).where(F.array_contains("wanted", F.col("line_no"))).select("line")
    sets = _with_sets(_with_shingles(lines, shingle_words), ranks).groupBy("line_set").agg(F.first("shingles").alias("shingles"))
    sets = write_and_read_parquet(sets, "line-shingles")
    both = (
        pairs.select(F.col("later.line_set").alias("line_set"), F.col("earlier.line_set").alias("other"))
        .join(sets, "line_set")
        .join(sets.select(F.col("line_set").alias("other"), F.col("shingles").alias("others")), "other")
    )
    common = F.size(F.array_intersect("shingles", "others"))
    return both.where(common >= threshold * (F.size("shingles") + F.size("others") - common) - 1e-9).select("line_set").distinct()


def repeated_lines(documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_key`` and the sorted ``removed`` line numbers, from 0.

    Words are runs of letters and digits without regard to case; a line of fewer than ``shingle_words``
    words is one shingle, and lines without words never count.  Lines are ordered by
    (doc_id, line number), null ids first.  A line is removed if any earlier line, kept or not, has the
    same shingles or a Jaccard similarity of at least ``threshold``.  Rows that repeat a
    doc_id are the same document: their equal lines at the same place don't remove each other.

    Large groups of similar lines are settled without comparing all pairs: every line first meets
    one earlier line, of those that come first under a shingle the one under most of its prefix,
    and only lines that don't match it meet all other earlier ones.
    """
    documents = documents.select("doc_id", with_keys(), "text")
    shingled = _with_shingles(_lines(documents), shingle_words)
    ranks = _bucket_ranks(shingled)
    n = F.size("shingles")
    prefix = F.slice("shingles", 1, (n - F.ceil(threshold * n - 1e-9) + 1).cast("int"))
    lines = _with_sets(shingled, ranks)
    lines = write_and_read_parquet(lines.select("doc_id", "doc_key", "line_no", "line_set", n.alias("n"), prefix.alias("prefix")), "line-prefixes")

    met = lines.select("line_set", F.explode("prefix").alias("shingle")).groupBy("shingle")
    met = met.agg(F.min("line_set").alias("least"), F.max("line_set").alias("most")).where("least < most").select("shingle")
    postings = join_few(lines.select("*", F.posexplode("prefix").alias("at", "shingle")), write_and_read_parquet(met, "met-shingles"), "shingle")
    postings = postings.groupBy("line_set").agg(
        F.min(F.struct("doc_id", "line_no", "doc_key", "n", F.size("prefix").alias("listed"), F.element_at("prefix", -1).alias("last"))).alias("first"),
        F.collect_set(F.struct("shingle", "at")).alias("met"),
    )
    common = (F.col("first.n") - F.col("first.listed") + F.size("met")).alias("common")
    place = F.struct("first.doc_id", "first.line_no", "first.doc_key", "line_set", "first.n", "first.last", "common", "met.at")
    postings = postings.select("line_set", "first", common, F.explode_outer("met").alias("met")).select("line_set", "met.shingle", place.alias("line"))
    postings = write_and_read_parquet(postings, "shared-shingles")
    shared = postings.join(postings.groupBy("shingle").agg(F.min("line").alias("earliest")), "shingle")

    def needed(a: Column, b: Column) -> Column:
        return (a["n"] + b["n"]) * (threshold / (1 + threshold)) - 1e-9

    def possible(later: str, earlier: str) -> Column:
        """Length and positional filters: enough shingles may still be common before and after this one.

        Of the prefix that ends first, shingles that no other prefix has are missing from the other line.
        """
        a, b = F.col(later), F.col(earlier)
        most = F.least(a["n"] - a["at"], b["n"] - b["at"]) + F.least(a["at"], b["at"])
        most = F.least(most, F.when(a["last"] <= b["last"], a["common"]).otherwise(b["common"]))
        return (b < a) & (a["line_set"] != b["line_set"]) & (F.least(a["n"], b["n"]) >= threshold * F.greatest(a["n"], b["n"]) - 1e-9) & (most >= needed(a, b))

    line = lambda c: F.struct(*[F.col(c)[k].alias(k) for k in ("doc_key", "line_no", "line_set", "n")])
    first_met = shared.where(possible("line", "earliest")).select(line("line").alias("later"), line("earliest").alias("earlier"))
    first_met = first_met.groupBy("later").agg(F.mode("earlier", True).alias("earlier"))
    settled = write_and_read_parquet(_similar(first_met, documents, ranks, threshold, shingle_words), "settled-lines")
    others = (
        postings.join(settled, "line_set", "left_anti")
        .select("shingle", F.col("line").alias("later"))
        .join(postings.select("shingle", F.col("line").alias("earlier")), "shingle")
        .where(possible("later", "earlier"))
        .groupBy(line("later").alias("later"), line("earlier").alias("earlier"))
        .agg(F.count("*").alias("met"))
    )
    # Of two similar lines, the prefix that ends first lacks at most n - needed shingles of the other line.
    a, b = F.col("later"), F.col("earlier")
    others = others.where(F.col("met") >= needed(a, b) + 1 - F.ceil(threshold * F.greatest(a["n"], b["n"]) - 1e-9)).drop("met")
    near = settled.union(_similar(others, documents, ranks, threshold, shingle_words)).withColumn("near", F.lit(True))
    firsts = lines.groupBy("line_set").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"))
    judged = firsts.join(near, "line_set", "left").where("near or copies > 1")
    judged = write_and_read_parquet(judged, "judged-lines")
    often = F.col("copies") * OFTEN > lines.count()
    few = F.broadcast(judged.where(often))  # fewer than OFTEN rows, by their definition
    others = lines.join(few.select("line_set"), "line_set", "left_anti").join(judged.where(~often), "line_set")
    return (
        lines.join(few, "line_set").unionByName(others)
        .where(F.coalesce("near", F.lit(False)) | (F.struct("doc_id", "line_no") > F.col("first")))
        .groupBy("doc_key")
        .agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    )


def drop_repeated_lines(documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Documents with their repeated lines (see ``repeated_lines``) taken out of ``text``, and ``lines_removed``.

    All rows and other columns stay; a column ``lines_removed`` is replaced.  A text may become empty, and a null one stays null.
    """
    removed = write_and_read_parquet(repeated_lines(documents, threshold, shingle_words), "removed-lines")
    rows = documents.select(F.struct(*documents.columns).alias("row"), with_keys())
    joined = join_few(rows, removed, "doc_key", "left", F.size("removed"))
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    changed = F.when(F.col("removed").isNull(), text).otherwise(kept).alias("text")
    columns = [c for c in documents.columns if c != "lines_removed"]
    return joined.select(
        *[changed if c == "text" else F.col(f"row.`{c}`") for c in columns],
        F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"),
    )
