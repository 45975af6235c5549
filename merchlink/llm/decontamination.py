"""Finding benchmark items inside documents by a prefix-filtered join on word shingles.

A window of an item can only occur where every shingle of it occurs, its rarest one
included.  So each window joins the corpus on that one shingle only; candidates that would
start before the text or run past its end are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.session import ensure_checkpoint_dir

KEYS_TO_BROADCAST = 1_000_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all non-ASCII characters, in order."""
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _shingles(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    hashed = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), hashed)).otherwise(
        F.array().cast("array<bigint>")
    )


def _document_key() -> Column:
    """Rows of equal id and text share a key, and so their result."""
    return F.xxhash64("doc_id", "text")


def find_items(documents: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 5) -> DataFrame:
    """One row per document that holds a window of an item: ``doc_key``, ``n_hit`` and ``item_ids``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is
    shorter; ASCII case and the characters between words do not count.  ``n_hit`` is the number of
    document words inside any window found, ``item_ids`` the sorted distinct ids (as text)
    of the items they come from.  Null or empty texts and items hold nothing; an item with a
    null id is searched like others but not named.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    items = (
        items.select(F.col("item_id").cast("string").alias("item_id"), split_words(ascii_lower("text")).alias("words"))
        .where("size(words) > 0")
        .distinct()
    )
    # lower() also folds non-ASCII letters: at worst that adds candidates.  Both sides fold word by word, since
    # the lower case of a Greek sigma depends on the letters around it.
    folded = lambda words: F.transform(words, lambda w: F.lower(w))
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(shingle_words))).distinct().collect())
    windows = None
    occurrences = None
    for length in lengths:  # one value, and a further one for each shorter length among the items
        same = items.where(F.least(F.size("words"), F.lit(shingle_words)) == length)
        wide = F.least(F.size("words"), F.lit(window_words))
        found = same.withColumn("shingles", _shingles(folded(F.col("words")), length)).select(
            "item_id",
            "shingles",
            F.explode(
                F.transform(
                    F.sequence(F.lit(0), F.size("words") - wide),
                    lambda j: F.struct(
                        F.array_join(F.slice("words", j + 1, wide), " ").alias("window"),
                        wide.alias("n_words"),
                        F.slice("shingles", j + 1, wide - length + 1).alias("shingles"),
                    ),
                )
            ).alias("w"),
        )
        found = found.select("item_id", "w.window", "w.n_words", F.posexplode("w.shingles").alias("ahead", "shingle"))
        text_words = folded(split_words(F.col("text")))
        in_corpus = documents.select(_document_key().alias("doc_key"), text_words.alias("words")).select(
            "doc_key", F.size("words").alias("doc_words"), F.posexplode(_shingles(F.col("words"), length)).alias("at", "shingle")
        )
        in_corpus = in_corpus.join(found.select("shingle").distinct(), "shingle")
        windows = found if windows is None else windows.union(found)
        occurrences = in_corpus if occurrences is None else occurrences.union(in_corpus)
    if windows is None:
        return documents.limit(0).select(
            F.lit(0).cast("long").alias("doc_key"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids")
        )
    occurrences = occurrences.distinct().checkpoint()
    frequency = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = (
        windows.join(frequency, "shingle", "left")
        .groupBy("item_id", "window", "n_words")
        .agg(F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "ahead")).alias("prefix"))
        .where("prefix.frequency > 0")
        .select("item_id", "window", "n_words", "prefix.shingle", "prefix.ahead")
    )
    candidates = (
        occurrences.join(rarest, "shingle")
        .withColumn("start", F.col("at") - F.col("ahead"))
        .where("start >= 0 and start + n_words <= doc_words")
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct("start", "n_words", "window", "item_id")).alias("candidates"))
        .checkpoint()
    )
    keys = candidates.select("doc_key")
    if keys.limit(KEYS_TO_BROADCAST + 1).count() <= KEYS_TO_BROADCAST:
        keys = F.broadcast(keys)  # 8 bytes each; beyond that number the join shuffles
    texts = documents.select(_document_key().alias("doc_key"), "text").join(keys, "doc_key", "left_semi").distinct()
    same_words = lambda words, c: F.array_join(F.slice(words, c["start"] + 1, c["n_words"]), " ") == c["window"]
    # a one-element outer transform binds the words, so that a text is split once, not for each candidate
    checked = lambda words: F.filter("candidates", lambda c: same_words(words, c))
    return (
        texts.join(candidates, "doc_key")
        .select("doc_key", F.flatten(F.transform(F.array(split_words(ascii_lower("text"))), checked)).alias("hits"))
        .where("size(hits) > 0")
        .select(
            "doc_key",
            F.size(
                F.array_distinct(
                    F.flatten(F.transform("hits", lambda c: F.sequence(c["start"], c["start"] + c["n_words"] - 1)))
                )
            ).cast("long").alias("n_hit"),
            F.array_sort(F.array_compact(F.array_distinct(F.transform("hits", lambda c: c["item_id"])))).alias("item_ids"),
        )
    )


def contamination(documents: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` (see ``find_items``)."""
    found = find_items(documents, items, window_words, shingle_words)
    counted = documents.select(
        "doc_id", _document_key().alias("doc_key"), F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words")
    )
    return counted.join(found, "doc_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, window_words: int = 10, shingle_words: int = 5) -> DataFrame:
    """Documents without any window of an item, all columns unchanged."""
    found = find_items(documents, items, window_words, shingle_words).select("doc_key").checkpoint()
    if found.limit(KEYS_TO_BROADCAST + 1).count() <= KEYS_TO_BROADCAST:
        found = F.broadcast(found)
    return documents.join(found, _document_key() == found["doc_key"], "left_anti")
