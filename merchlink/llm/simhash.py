"""Near-duplicate documents by SimHash fingerprints and an inverted index over their bytes.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of their 8
bytes, so at least 8 - d bytes agree in place.  The index lists fingerprints under groups
of positional bytes, chosen so that any such pair meets in at least one list; pairs that
meet are counted for agreeing bytes, and those that reach 8 - d are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.llm.joins import join_few, with_keys
from merchlink.operators.components import connected_components
from merchlink.session import ensure_checkpoint_dir

SEED = 42
BLOCK = 1024  # fingerprints of one list that are compared at once, with as many others


def simhash(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the hashes of all word shingles, repeats included.

    ASCII letters are lower-cased and words separated by ASCII white space.  A text of fewer words
    is one shingle; without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    joined = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    total = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in joined), ">u8", n)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big")


def add_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (bigint) of each whole text, replacing a column of that name; null: as without words."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return documents.withColumn("fingerprint", fingerprint(F.col("text")))


def byte_groups(max_distance: int) -> list[tuple[int, ...]]:
    """Groups of byte positions, one of which agrees whenever 8 - max_distance bytes do.

    Of that many agreeing bytes, half (rounded up) lie in the first or in the last four.
    """
    together = max((8 - max_distance + 1) // 2, 1)
    return [c for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for c in combinations(half, together)]


def _links_in_lists(max_distance: int):
    """Links each fingerprint of a list to the smallest one it is connected with inside that list."""

    def connect(values: np.ndarray) -> np.ndarray:
        """values: lists of equal length, one per row; returns for each entry its smallest connected entry."""
        differing = values[:, :, None] ^ values[:, None, :]
        agreeing = (differing.view(np.uint8).reshape(*differing.shape, 8) == 0).sum(axis=3)
        near = (agreeing >= 8 - max_distance) & (np.bitwise_count(differing) <= max_distance)
        labels = np.broadcast_to(np.arange(values.shape[1]), values.shape).copy()
        while True:
            reached = np.where(near, labels[:, None, :], values.shape[1]).min(axis=2)
            reached = np.take_along_axis(reached, reached, axis=1)
            if (reached == labels).all():
                return np.take_along_axis(values, labels, axis=1)
            labels = reached

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("fingerprints")
            flat, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            lengths = np.diff(offsets)
            for length in np.unique(lengths):
                starts = offsets[:-1][lengths == length]
                at_once = max(1, (1 << 20) // int(length) ** 2)
                for first in range(0, len(starts), at_once):
                    values = flat[starts[first : first + at_once, None] + np.arange(length)]
                    linked = connect(values)
                    changed = linked != values
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values[changed].view(np.int64)), pa.array(linked[changed].view(np.int64))], names=["a", "b"]
                    )

    return run


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Not every near pair gets a link of its own, but any two are joined by a chain.  A list
    longer than ``BLOCK`` is cut into blocks by hash and each pair of blocks compared in
    its own task, so a list of any length spreads out and no link is missed.
    """
    f = F.col("fingerprint")
    byte = lambda k: F.shiftrightunsigned(f, 56 - 8 * k).bitwiseAND(255)
    groups = []
    for number, positions in enumerate(byte_groups(max_distance)):
        key = F.lit(number)
        for k in positions:
            key = F.shiftleft(key.cast("long"), 8).bitwiseOR(byte(k))
        groups.append(key)
    postings = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*groups)).alias("entry"))
    longer = postings.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", "entry"), F.col("blocks")).cast("int")
    lists = (
        postings.join(longer, "entry")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("entry", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
        .select("fingerprints")
    )
    return lists.mapInArrow(_links_in_lists(max_distance), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach, the document's own included.
    Documents without words share fingerprint 0 and are linked.  A null doc_id takes part
    but names a component only if all its ids are null; repeated rows are kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = add_fingerprint(documents.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    connected = connected_components(fingerprint_links(marked, max_distance))
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = firsts.join(connected.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest doc_id; null ids come last.

    Rows are told apart by doc_id and text, so different texts under one id are judged on their own.
    Of rows that repeat both, one stays.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = add_fingerprint(documents.select("doc_id", "text"), shingle_words).select("doc_id", with_keys(), "fingerprint").checkpoint()
    connected = connected_components(fingerprint_links(marked, max_distance)).withColumnRenamed("node", "fingerprint")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    kept = (
        marked.groupBy("fingerprint")
        .agg(F.min(order).alias("first"))
        .join(connected, "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint"))
        .agg(F.min("first").alias("first"))
        .select("first.doc_key", F.lit(True).alias("kept"))
    )
    counted = marked.groupBy("doc_key").agg(F.count("*").alias("n")).join(kept, "doc_key", "left")
    others = counted.where("kept is null or n > 1").select("doc_key", F.col("kept").isNotNull().alias("repeated")).checkpoint()
    rows = documents.select(F.struct(*documents.columns).alias("row"), with_keys())
    single = join_few(rows, others.select("doc_key"), "doc_key", "left_anti").select("row.*")
    repeated = join_few(rows, others.where("repeated").select("doc_key"), "doc_key", "left_semi")
    return single.unionByName(repeated.groupBy("doc_key").agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*"))
