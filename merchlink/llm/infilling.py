"""Fill-in-the-middle examples: documents cut into prefix, middle and suffix and put in another order.

Where a text is cut depends on its number of characters, which Spark's UTF-8 strings do not
know.  Texts are therefore cut into chunks where a rolling hash of the last 32 bytes says so;
equal passages give equal chunks wherever they stand.  The number of characters begun in a
chunk is kept under the chunk's whole content, so a passage that many documents share is
counted once per worker.  Adding up the chunks' counts gives the length of a document and the
one chunk that holds a cut; only that chunk is searched for the cut's byte.  A chunk may end
within a character: the character then counts where it begins, so the sums stay exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW = 32
SLICE_BYTES = 1 << 20
CHUNK_BITS = 11  # chunks of 2 KB on average
CACHED_CHUNK = 1 << 16
CACHE_BYTES = 32 << 20
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks of ``data`` end, the last end included; decided by the 32 bytes before each end alone."""
    ends = []
    for start in range(0, len(data), SLICE_BYTES):
        begin = max(start - WINDOW + 1, 0)
        h = _GEAR[data[begin : start + SLICE_BYTES]]
        for step in (1, 2, 4, 8, 16):  # after a step each value covers twice as many bytes
            older = h[:-step] << np.uint32(step)
            h[step:] += older
        found = np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + begin + 1
        ends.append(found[(found > start) & (found >= WINDOW)])
    ends.append(np.array([len(data)]))
    return np.unique(np.concatenate(ends)) if len(data) else np.zeros(0, np.int64)


class ChunkCounts:
    """Characters begun in a chunk, remembered by the chunk's content; forgetting only costs time."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held = 0

    def __call__(self, chunk: np.ndarray) -> int:
        if len(chunk) > CACHED_CHUNK:
            return int(np.count_nonzero((chunk & 0xC0) != 0x80))
        content = chunk.tobytes()
        count = self.known.get(content)
        if count is None:
            count = int(np.count_nonzero((chunk & 0xC0) != 0x80))
            if self.held > CACHE_BYTES:
                self.known.clear()
                self.held = 0
            self.known[content] = count
            self.held += len(content)
        return count


def locate(data: np.ndarray, ends: np.ndarray, total: np.ndarray, character: int) -> int:
    """The byte at which a character (counted from 0) begins; ``total`` are the running counts of the chunks."""
    if not len(ends) or character >= total[-1]:
        return len(data)
    at = int(np.searchsorted(total, character, side="right"))
    start, before = (int(ends[at - 1]), int(total[at - 1])) if at else (0, 0)
    begins = np.flatnonzero((data[start : ends[at]] & 0xC0) != 0x80)
    return start + int(begins[character - before])


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array, count: ChunkCounts) -> pa.Array:
    """Length of each text and its two cuts, in characters and in bytes (see ``fill_in_middle``)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    draws = zip(first.to_pylist(), second.to_pylist())
    rows = np.zeros((5, len(texts)), np.int64)
    for i, (a, b) in enumerate(draws):
        text = data[offsets[i] : offsets[i + 1]]
        ends = chunk_ends(text)
        total = np.cumsum([count(text[s:e]) for s, e in zip(np.append(0, ends[:-1]), ends)]) if len(ends) else ends
        n = int(total[-1]) if len(total) else 0
        low, high = sorted((a % (n + 1), b % (n + 1)))
        low_byte, high_byte = locate(text, ends, total, low), locate(text, ends, total, high)
        rows[:, i] = n, low, high - low, low_byte, high_byte - low_byte
    return pa.StructArray.from_arrays([pa.array(r) for r in rows], CUT_FIELDS)


CUT_FIELDS = ["n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes"]


def draw(seed: int, number: int) -> Column:
    """The ``number``-th (from 0) of eight 32-bit numbers drawn from the seed and ``doc_id`` (null: no digits)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Add ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``infilling``, the new text.

    Two draws between 0 and ``n`` cut the text in three.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle; ``suffix_first_percent`` of the cut texts) or
    ``plain``: ``plain_percent`` of all texts, and those that are empty or hold a marker already,
    stay as they are and have null lengths.  A null text counts as empty.  All draws depend on
    ``seed`` and ``doc_id`` alone.  Other columns stay; columns of the added names are replaced.
    """
    counts = ChunkCounts()

    @F.arrow_udf("n long, prefix_chars long, middle_chars long, prefix_bytes long, middle_bytes long")
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_texts(texts, first, second, counts)

    added = ["n", "form", "prefix_chars", "middle_chars", "infilling"]
    text = F.coalesce(F.col("row.text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw(seed, 2) % 100 >= 100 - plain_percent), "plain")
        .when(draw(seed, 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id")
    cut = rows.select("row", form.alias("form"), cuts(F.col("row.text"), draw(seed, 0), draw(seed, 1)).alias("cut"))
    body = text.cast("binary")
    after = F.col("cut.prefix_bytes") + F.col("cut.middle_bytes")
    piece = lambda start, length: F.substr(body, (start + 1).cast("int"), length.cast("int")).cast("string")
    prefix = piece(F.lit(0), F.col("cut.prefix_bytes"))
    middle = piece(F.col("cut.prefix_bytes"), F.col("cut.middle_bytes"))
    suffix = piece(after, F.octet_length(body) - after)
    tag = F.lit
    infilling = (
        F.when(F.col("form") == "psm", F.concat(tag(PREFIX), prefix, tag(SUFFIX), suffix, tag(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(tag(SUFFIX), suffix, tag(PREFIX), prefix, tag(MIDDLE), middle))
        .otherwise(text)
    )
    cut_only = lambda name: F.when(F.col("form") != "plain", F.col(f"cut.{name}")).alias(name)
    return cut.select(
        *[F.col(f"row.`{c}`") for c in documents.columns if c not in added],
        F.col("cut.n").alias("n"),
        "form",
        cut_only("prefix_chars"),
        cut_only("middle_chars"),
        infilling.alias("infilling"),
    )


def restored(infilling: str = "infilling", form: str = "form") -> Column:
    """The original text, from the new one and its form; exact, because cut texts hold no marker of their own."""
    parts = F.split(F.col(infilling), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(infilling))
    )
