"""Bitemporal versions: what was known on one day about the state of another.

A version counts from its own change time until the next later version known by then.  As later
deliveries come in, that end moves to earlier times.  Going through a record's versions from
the last to the first, only those matter that were known before all versions between; they are
kept on a stack, every version is put there and taken off once, and each time it is taken off
one span ends.  So there are at most two spans for each version, and no version is compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlink.operators.master import version_order

Span = tuple[int, int | None, int | None]


def spans_of(updated: int | None, loaded: int, later: list[tuple[int | None, int]]) -> list[Span]:
    """(known_from, known_to, valid_to) of a version; ``later`` is the stack of (updated, loaded), changed in place."""
    ends = []
    while later and later[-1][1] > loaded:
        ends.append(later.pop())
    valid_to, ended = (later[-1][0], True) if later else (None, False)
    if later and later[-1][1] == loaded:
        later.pop()
    later.append((updated, loaded))
    found: list[list] = []
    known = loaded
    for end, at in [*reversed(ends), (None, None)]:
        if not (ended and valid_to == updated) and known != at:
            if found and found[-1][2] == valid_to and found[-1][1] == known:
                found[-1][1] = at
            else:
                found.append([known, at, valid_to])
        known, valid_to, ended = at, end, True
    return [tuple(s) for s in found]


SPANS = pa.list_(pa.struct([("known_from", pa.int64()), ("known_to", pa.int64()), ("valid_to", pa.int64())]))


def _with_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, later = object(), []
    for batch in batches:
        spans = []
        for key, updated, loaded in zip(*(batch.column(c).to_pylist() for c in ("_key", "_updated", "_loaded"))):
            if key != current:
                current, later = key, []
            spans.append([dict(zip(("known_from", "known_to", "valid_to"), s)) for s in spans_of(updated, loaded, later)])
        yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(spans, SPANS)], names=["_row", "_spans"])


def bitemporal_versions(records: DataFrame, key: str = "rec_id") -> DataFrame:
    """Every version in ``records`` (updated_at, loaded_at and other columns; no row twice) with the spans
    known_from, known_to, valid_from, valid_to in which it is in force; the ends do not belong to them.

    NULL means open.  A NULL updated_at is earlier than any time.  Versions never in force are left out.
    A key's versions pass through one task one by one, so their number does not matter for memory."""
    row = F.struct(*records.columns)
    narrow = records.select(
        F.col(key).alias("_key"), F.unix_micros("updated_at").alias("_updated"), F.unix_micros("loaded_at").alias("_loaded"),
        version_order().alias("_order"), row.alias("_row"),
    )
    ordered = narrow.repartition("_key").sortWithinPartitions("_key", F.desc("_order")).drop("_order")
    row_type = ordered.schema["_row"].dataType.simpleString()
    spanned = ordered.mapInArrow(_with_spans, f"_row {row_type}, _spans array<struct<known_from:long,known_to:long,valid_to:long>>")
    each = spanned.select("_row.*", F.explode("_spans").alias("_span"))
    time = lambda c: F.timestamp_micros(F.col(f"_span.{c}")).alias(c)
    return each.select(*records.columns, time("known_from"), time("known_to"), F.col("updated_at").alias("valid_from"), time("valid_to"))
