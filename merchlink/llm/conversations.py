"""Repair of damaged conversations: the cheapest edits after which turns follow a legal pattern.

Legal conversations have an optional system turn and then user and assistant turns in pairs.
The repair grammar is in Chomsky normal form: a symbol (p, q) stands for a run of turns that
takes a conversation from state p to state q, its only binary rules are
(p, q) -> (p, r) (r, q), and its terminal rules are edits of one turn.  Every symbol of every
span holds the minimum (cost, audit), and inserted turns are closed over before and after each
turn.  Spans are combined bottom-up by length.  Since each symbol allows every r, any one place
to divide a span yields all of its derivations, so spans of length 1, 2, 4, ... suffice and a
conversation of n turns takes n combinations, not n cubed.

Turns are laid out by range, so that a long conversation spreads over several tasks.  Each task
parses its stretches; a stretch becomes one cell per symbol, and only these meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlink.session import ensure_checkpoint_dir

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
STATES = range(4)
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ACCEPTED = (0, 3)
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: the least (cost, audit) for every symbol."""
    best: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            other = right.get((r, q))
            if other is not None:
                found = (cost + other[0], audit + other[1])
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _insertions() -> Cell:
    """Every symbol that inserted user and assistant turns alone can make."""
    closed: Cell = {(p, p): (0, "") for p in STATES}
    one = closed | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role in "ua"}
    for _ in STATES:
        closed = combine(closed, one)
    return closed


INSERTED = _insertions()


@lru_cache(maxsize=None)
def turn_cell(role: str, fault: str) -> Cell:
    """The edits of one turn: ``fault`` is ``x`` (must go), ``t`` (cut off) or a blank."""
    edits: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        for (p, wanted), q in STEPS.items():
            if wanted == role:
                found = (KEEP + extra, "K")
            elif wanted in "ua":
                found = (REROLE + extra, "R")
            else:
                continue
            edits[p, q] = min(found, edits.get((p, q), found))
    return combine(combine(INSERTED, edits), INSERTED)


def deleted_run(n: int) -> Cell:
    """A run of ``n`` turns that all must go."""
    return combine(combine(INSERTED, {(p, p): (DELETE * n, "D" * n) for p in STATES}), INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """The cell of consecutive spans, combined bottom-up by length."""
    while len(cells) > 1:
        joined = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = joined + cells[len(joined) * 2 :]
    return cells[0] if cells else INSERTED


STRETCH = (
    "conv_id {id}, part int, first_row long, cells array<struct<p:int,q:int,cost:long,audit:string>>, "
    "copies array<struct<row:long,n:long>>, opens string, closes string, illegal long"
)


def legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def parse_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation's stretch of consecutive rows in this partition."""
    current, cells, copies, first, opens, last, illegal = None, [], [], 0, "", "", 0
    done: list[dict] = []
    schema = None

    def finish() -> None:
        cell = parse(cells)
        table = [{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in cell.items()]
        done.append({"conv_id": current[1], "part": current[0], "first_row": first, "cells": table, "copies": copies,
                     "opens": opens, "closes": last, "illegal": illegal})

    for batch in batches:
        schema = pa.schema([
            ("conv_id", batch.schema.field("conv_id").type), ("part", pa.int32()), ("first_row", pa.int64()),
            ("cells", pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
            ("copies", pa.list_(pa.struct([("row", pa.int64()), ("n", pa.int64())]))),
            ("opens", pa.string()), ("closes", pa.string()), ("illegal", pa.int64()),
        ])
        for part, conv, row, role, fault, n in zip(*(batch.column(c).to_pylist() for c in ("part", "conv_id", "row_no", "initial", "fault", "n"))):
            if (part, conv) != current:
                if current is not None:
                    finish()
                current, cells, copies, first, opens, last, illegal = (part, conv), [], [], row, role, None, 0
            if last is not None and not legal(last, role):
                illegal += 1
            cells.append(turn_cell(role if role in ("s", "u", "a") else "", fault))
            if n > 1:
                cells.append(deleted_run(n - 1))
                copies.append({"row": row, "n": n})
                illegal += (n - 1) * (not legal(role, role))
            last = role
        if len(done) >= 1000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if current is not None:
        finish()
        yield pa.RecordBatch.from_pylist(done, schema)


def choose_edits(stretches: pa.Array) -> pa.Array:
    """For each conversation, its stretches in order: cost, audit, jumps between them, and each stretch's edits."""
    out = []
    for parts in stretches.to_pylist():
        best = {0: (0, "", ())}
        illegal, last = 0, None
        for s in parts:
            if last is not None and not legal(last, s["opens"]):
                illegal += 1
            illegal, last = illegal + s["illegal"], s["closes"]
            step: dict[int, tuple] = {}
            for c in s["cells"]:
                if c["p"] in best:
                    cost, audit, pieces = best[c["p"]]
                    found = (cost + c["cost"], audit + c["audit"], (*pieces, c["audit"]))
                    if c["q"] not in step or found[:2] < step[c["q"]][:2]:
                        step[c["q"]] = found
            best = step
        cost, audit, pieces = min((best[q] for q in ACCEPTED if q in best), key=lambda b: b[:2])
        length, before, chosen = len(audit) - audit.count("D"), 0, []
        for s, piece in zip(parts, pieces):
            chosen.append({"part": s["part"], "first_row": s["first_row"], "copies": s["copies"], "edits": piece, "position": before, "length": length})
            before += len(piece) - piece.count("D")
        out.append({"cost": cost, "audit": audit, "illegal": illegal, "stretches": chosen})
    return pa.array(out, CHOSEN)


CHOSEN = pa.struct([
    ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
    ("stretches", pa.list_(pa.struct([
        ("part", pa.int32()), ("first_row", pa.int64()), ("copies", pa.list_(pa.struct([("row", pa.int64()), ("n", pa.int64())]))),
        ("edits", pa.string()), ("position", pa.int64()), ("length", pa.int64())]))),
])
CHOSEN_DDL = (
    "struct<cost:long,audit:string,illegal:long,stretches:array<struct<part:int,first_row:long,"
    "copies:array<struct<row:long,n:long>>,edits:string,position:long,length:long>>>"
)
PLACED_ROWS = 10_000


def place_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn of the repaired conversations: position, edit, wanted role, and the row it comes from (null: new)."""
    for batch in batches:
        field = batch.schema.field("conv_id")
        names = ["conv_id", "position", "edit", "role_wanted", "row_no"]
        for conv, s in zip(batch.column("conv_id").to_pylist(), batch.column("stretch").to_pylist()):
            copies = {c["row"]: c["n"] for c in s["copies"]}
            position, row, skip, rows = s["position"], s["first_row"], 0, []
            odd = s["length"] % 2
            for edit in s["edits"]:
                if edit != "I":
                    source = None if skip else row
                    if skip:
                        skip -= 1
                    else:
                        skip = copies.get(row, 1) - 1
                        row += 1
                if edit != "D":
                    wanted = "system" if odd and position == 0 else ("user", "assistant")[(position - odd) % 2]
                    rows.append((position, edit, wanted, source if edit != "I" else None))
                    position += 1
                if len(rows) >= PLACED_ROWS:
                    yield _placed(conv, rows, field, names)
                    rows = []
            if rows:
                yield _placed(conv, rows, field, names)


def _placed(conv: object, rows: list[tuple], field: pa.Field, names: list[str]) -> pa.RecordBatch:
    position, edit, wanted, source = zip(*rows)
    columns = [pa.array([conv] * len(rows), field.type), pa.array(position, pa.int64()), pa.array(edit), pa.array(wanted), pa.array(source, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=names)


@dataclass
class Repairs:
    """``conversations``: one row each with gaps, faults, cost and audit; ``turns``: the repaired turns in order."""

    conversations: DataFrame
    turns: DataFrame


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


def with_faults(turns: DataFrame) -> DataFrame:
    """Each different turn of a conversation once, with its number of copies and first fault.

    Columns: conv_id, turn, role, text, initial, n, and the flags blank, repeated (role and text
    occur in an earlier turn) and truncated (the last written character ends no sentence)."""
    rows = turns.select("conv_id", "turn", _text("role").alias("role"), _text("text").alias("text"))
    rows = rows.withColumn("text_key", F.struct(F.xxhash64("text"), F.hash("text"), F.length("text")))
    each = rows.groupBy("conv_id", "turn", "role", "text_key").agg(F.count("*").alias("n"), F.any_value("text").alias("text"))
    when = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    firsts = each.groupBy("conv_id", "role", "text_key").agg(F.min(when).alias("first")).select(
        F.struct("conv_id", "role", "text_key", F.col("first.turn").alias("turn")).alias("id"), F.lit(True).alias("is_first")
    )
    each = each.withColumn("id", F.struct("conv_id", "role", "text_key", "turn"))
    marked = each.join(firsts, each["id"].eqNullSafe(firsts["id"]), "left").drop("id")
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    return marked.select(
        "conv_id", "turn", "role", "text", "n",
        F.substring("role", 1, 1).alias("initial"),
        (last == "").alias("blank"),
        F.col("is_first").isNull().alias("repeated"),
        (~last.isin("", ".", "!", "?")).alias("truncated"),
    )


def repair_conversations(turns: DataFrame) -> Repairs:
    """Repair conversations given as turns (conv_id, turn, role, text); other columns are not read.

    Turns are taken in order of ``turn`` (null first), then role and text.  A turn has one fault:
    ``blank`` text, ``duplicate`` (role and text stood earlier) or ``truncated``.  Edits and costs:
    keep K 0, change the role to user or assistant R 1, delete D 2 (blank and duplicate turns must
    go), insert an empty user or assistant turn I 5; a truncated turn that stays costs 5 more.  The
    audit lists the cheapest edits in order, of equal ones the least in ASCII order.  Null roles and
    texts count as one space.  An empty table gives empty results.

    ``conversations``: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours that may not follow each other), cost, audit.  ``turns``: conv_id, position, role, text, edit.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = with_faults(turns).repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    laid = laid.withColumn("row_no", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
    fault = F.when(F.col("blank") | F.col("repeated"), "x").when(F.col("truncated"), "t").otherwise(" ")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    stretches = laid.select("part", "conv_id", "row_no", "initial", fault.alias("fault"), "n").mapInArrow(parse_stretches, STRETCH.format(id=id_type))
    # one row for each task that holds turns of the conversation
    fields = ("part", "first_row", "cells", "copies", "opens", "closes", "illegal")
    whole = stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("stretches"))
    chosen = whole.select("conv_id", F.arrow_udf(choose_edits, CHOSEN_DDL)("stretches").alias("c")).checkpoint()

    gone = F.when(F.col("blank"), 0).when(F.col("repeated"), F.col("n")).otherwise(F.col("n") - 1)
    whole_turn = ~F.col("blank") & ~F.col("repeated") & F.col("truncated")
    counts = laid.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(gone).alias("duplicate"),
        F.count_if(whole_turn).alias("truncated"),
    )
    same = counts["conv_id"].eqNullSafe(chosen["conv_id"])
    conversations = counts.join(chosen, same).select(
        counts["conv_id"], "gaps", "blank", "duplicate", "truncated", "c.illegal", "c.cost", "c.audit"
    )
    pieces = chosen.select("conv_id", F.explode("c.stretches").alias("stretch"))
    placed = pieces.mapInArrow(place_turns, f"conv_id {id_type}, position long, edit string, role_wanted string, row_no long")
    new = placed.where("edit = 'I'").select("conv_id", "position", F.col("role_wanted").alias("role"), F.lit("").alias("text"), "edit")
    kept = placed.where("edit <> 'I'").join(laid.select("row_no", "role", "text"), "row_no")
    role = F.when(F.col("edit") == "R", F.col("role_wanted")).otherwise(F.col("role")).alias("role")
    return Repairs(conversations, kept.select("conv_id", "position", role, "text", "edit").union(new))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (hex) of each conversation's ``role:text`` lines in order of position, joined by newlines.

    Turns are read one after the other, so a conversation's length does not matter for memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        current, running, done, field = None, None, [], None

        def flush() -> pa.RecordBatch:
            ids, digests = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(ids, field.type), pa.array(digests)], names=["conv_id", "sha256"])

        for batch in batches:
            field = batch.schema.field("conv_id")
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            if len(done) >= PLACED_ROWS:
                yield flush()
                done = []
        if running is not None:
            done.append((current, running.hexdigest()))
            yield flush()

    line = F.concat_ws(":", "role", "text").alias("line")
    ordered = turns.select("conv_id", "position", line).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "line").mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
