"""Repair of damaged conversations with as few edits as possible.

A repaired conversation may begin with a system turn; after that, user and
assistant alternate, from a user to an assistant. The edits are one letter each:

- ``K`` keeps a turn, at no cost;
- ``R`` gives a turn the other of the roles user and assistant, for 3;
- ``D`` deletes a turn, for 4; turns without words and repeated turns must go;
- ``I`` inserts a turn without text, for 3.

A turn that stays although it breaks off in mid-sentence costs 3 more. Of the
cheapest edits, those whose letters come first in ASCII are taken.

The edits are found by depth-first branch and bound. Long conversations are
searched in pieces of 64 turns, for every role that may precede and follow a
piece, and the pieces are joined afterwards, so no task searches a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.ordering import number_rows
from orderlens.llm.storage import materialize

PIECE_TURNS = 64
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_SPACE = r"\x20\x09-\x0D"

# What a repaired conversation ends in so far: nothing, a system turn, a user turn or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The turn that may follow each of them, besides a system turn at the start.
_FOLLOWS = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
_COMPLETE = (_START, _ASSISTANT)
_LEGAL = ("su", "ua", "au")

_ORDER = ["conv_id", "turn", "role", "_head", "_digest"]


def _with_order(turns: DataFrame) -> DataFrame:
    """The turns with all columns of their order: those of equal number go by role, then text."""
    return turns.select(
        "conv_id", "turn", "role", "text", F.substring("text", 1, 64).alias("_head"), F.md5("text").alias("_digest")
    )


def _type_of(turns: DataFrame, column: str) -> str:
    return turns.schema[column].dataType.simpleString()


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and the letters of its cheapest repair.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored. Null turn numbers come first. Turns of equal number go
    by role, then text. A null role is one that no repaired turn can have; a
    null text has no words. Rows with a null ``conv_id`` are one conversation.
    ``conversations`` may name the ``conv_id`` of more conversations, which have
    lost all their turns: their counts are 0 and their repair is empty.

    Returns ``conv_id``, ``gaps`` (missing turn numbers between the first and
    the last), ``blank``, ``duplicate`` and ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles can't follow each other),
    ``cost`` and ``audit``, the letters.
    """
    rows = _find_faults(turns)
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    plans = _search_repairs(rows).withColumnRenamed("conv_id", "_conv")
    planned = counts.join(plans, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    if conversations is None:
        return planned
    every = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct().select(F.col("conv_id").alias("_conv"))
    lost = {name: "" if name == "audit" else 0 for name in planned.columns if name != "conv_id"}
    planned = every.join(planned, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return planned.select(F.col("_conv").alias("conv_id"), *[F.coalesce(n, F.lit(v)).alias(n) for n, v in lost.items()])


def _find_faults(turns: DataFrame) -> DataFrame:
    """Each turn's place in the whole table, first letter of its role, and first fault: b, d, t or -."""
    words, ended = F.col("text").rlike(f"[^{_SPACE}]"), F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    fault = F.when(F.coalesce(~words, F.lit(True)), "b").when(~ended, "t").otherwise("-")
    rows = number_rows(_with_order(turns).withColumn("fault", fault).drop("text"), _ORDER)
    # What only the whole conversation tells of a turn: its text is new, or it comes first or last.
    ends = rows.groupBy("conv_id").agg(F.min("position").alias("opens"), F.max("position").alias("closes"))
    new = rows.groupBy("conv_id", "role", "_digest").agg(F.min("position").alias("new"))
    marks = [table.select(F.col(m).alias("position"), F.lit(m).alias("mark")) for table, m in ((new, "new"), (ends, "opens"), (ends, "closes"))]
    marks = marks[0].unionByName(marks[1]).unionByName(marks[2]).groupBy("position")
    marks = marks.agg(*[F.max(F.col("mark") == m).alias(m) for m in ("new", "opens", "closes")])
    repeated = (F.col("fault") != "b") & ~F.coalesce("new", F.lit(False))
    rows = rows.join(marks, "position", "left").select(
        "conv_id",
        "turn",
        "position",
        F.when(F.length("role") > 0, F.substring("role", 1, 1)).otherwise("-").alias("initial"),
        F.when(repeated, "d").otherwise(F.col("fault")).alias("fault"),
        *[F.coalesce(m, F.lit(False)).alias(m) for m in ("opens", "closes")],
    )
    return materialize(rows, "turns")


def _search_repairs(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``illegal``, ``cost`` and ``audit`` of every conversation."""
    conv = f"conv_id {_type_of(rows, 'conv_id')}"
    pieces = rows.groupBy("conv_id", F.floor(F.col("position") / PIECE_TURNS).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("position", "initial", "fault"))).alias("turns"),
        F.max("opens").alias("opens"),
        F.max("closes").alias("closes"),
    )
    letters = [F.array_join(f"turns.{column}", "").alias(column) for column in ("initial", "fault")]
    repairs = "array<struct<before: int, after: int, cost: long, audit: string>>"
    pieces = pieces.select("conv_id", "piece", *letters, "opens", "closes")
    pieces = pieces.mapInArrow(_search_pieces, f"{conv}, piece long, initial string, repairs {repairs}")
    # A conversation's pieces take a fixed multiple of the room of its audit, which is one value.
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "initial", "repairs"))).alias("pieces"))
    return whole.mapInArrow(_join_pieces, f"{conv}, illegal long, cost long, audit string")


def _search_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        conv, piece, initials, faults, opens, closes = batch.columns
        found = []
        for roles, marks, first, last in zip(*(c.to_pylist() for c in (initials, faults, opens, closes))):
            pairs = [(b, a) for b in ((_START,) if first else _FOLLOWS) for a in ((None,) if last else _FOLLOWS)]
            best = [(b, a, _cheapest_edits(roles, marks, b, a)) for b, a in pairs]
            found.append([{"before": b, "after": a, "cost": e[0], "audit": e[1]} for b, a, e in best if e])
        yield pa.RecordBatch.from_arrays([conv, piece, initials, pa.array(found, kind)], ["conv_id", "piece", "initial", "repairs"])


def _cheapest_edits(roles: str, faults: str, before: int, after: int | None) -> tuple[int, str] | None:
    """The least (cost, audit) that turns a piece with these roles and faults into a legal one.

    ``before`` is what the conversation ends in so far, ``after`` what it must
    end in then; without ``after`` it must be complete, and turns may be added at the end.

    Depth first: a stack of prefixes, the most promising on top. A prefix is
    given up if what it has cost and what the faults of the turns left must cost
    exceed the best repair so far, or if another prefix reached the same node,
    the turn and the role before it, for less.
    """
    end, left = len(roles), [0]
    for fault in reversed(faults):
        left.append(left[-1] + {"b": DELETE, "d": DELETE, "t": min(DELETE, TRUNCATED)}.get(fault, 0))
    left.reverse()
    best, reached, stack = None, {}, [(0, "", 0, before)]
    while stack:
        cost, audit, at, state = stack.pop()
        if best and (cost + left[at], audit) > best or reached.get((at, state), (cost + 1,)) <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == end and (state == after or after is None and state in _COMPLETE):
            best = min(best or (cost, audit), (cost, audit))
        role, follows = _FOLLOWS[state]
        moves = []
        if at < end or after is None:
            moves.append((cost + INSERT, audit + "I", at, follows))
        if at < end:
            moves.append((cost + DELETE, audit + "D", at + 1, state))
            if faults[at] not in "bd":
                stays = cost + (TRUNCATED if faults[at] == "t" else 0)
                moves.append((stays + RELABEL, audit + "R", at + 1, follows))
                if roles[at] == role:
                    moves.append((stays, audit + "K", at + 1, follows))
                elif roles[at] == "s" and state == _START:
                    moves.append((stays, audit + "K", at + 1, _SYSTEM))
        stack += sorted(moves, key=lambda move: (move[0] + left[move[2]], move[1]), reverse=True)
    return best


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        joined = [_join_repairs(pieces) for pieces in batch.column("pieces").to_pylist()]
        columns = [pa.array(c, t) for c, t in zip(zip(*joined), (pa.int64(), pa.int64(), pa.string()))] if joined else [[], [], []]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "illegal", "cost", "audit"])


def _join_repairs(pieces: list[dict]) -> tuple[int, int, str]:
    """The illegal neighbours of a conversation, and the least cost and audit over all its pieces.

    Audits up to the end of a piece have a letter for each turn and end in one,
    so none is the beginning of another, and their order stays the same
    whatever follows. It is kept as a rank instead of comparing them again.
    """
    roles = "".join(piece["initial"] for piece in pieces)
    illegal = sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))
    # For each state: cost, rank and the audits as (all before, last).
    ends = {_START: (0, 0, None)}
    for piece in pieces:
        best = {}
        for repair in piece["repairs"]:
            if repair["before"] in ends:
                cost, rank, before = ends[repair["before"]]
                found = (cost + repair["cost"], rank, repair["audit"], before)
                best[repair["after"]] = min(best.get(repair["after"], found), found, key=lambda f: f[:3])
        ranks = sorted((rank, audit) for _, rank, audit, _ in best.values())
        ends = {after: (cost, ranks.index((rank, audit)), (before, audit)) for after, (cost, rank, audit, before) in best.items()}
    ((cost, _, path),) = ends.values()
    audits = []
    while path:
        path, audit = path
        audits.append(audit)
    return illegal, cost, "".join(reversed(audits))


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, by the ``audit`` letters of ``plan_repairs``.

    Returns ``conv_id``, ``place`` (0, 1, ... within the conversation),
    ``turn`` (null where inserted), ``role``, ``text`` and ``edit``, the letter.
    The rows of a conversation stand together in the order of their places. They
    pass through their task one by one, so a conversation may be of any length.
    """
    nothing = [F.lit(None).cast(_type_of(turns, c)).alias(c) for c in ("turn", "role", "text")]
    letters = plans.where("audit != ''").select("conv_id", *nothing, F.lit("").alias("_head"), F.lit("").alias("_digest"), "audit")
    both = letters.unionByName(_with_order(turns).withColumn("audit", F.lit(None).cast("string")))
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER[1:])
    schema = f"conv_id {_type_of(turns, 'conv_id')}, place long, turn {_type_of(turns, 'turn')}, role string, text string, edit string"
    return both.select("conv_id", "turn", "role", "text", "audit").mapInArrow(_apply_letters, schema)


def _apply_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, place, last = None, "", 0, 0, ""
    names = ["conv_id", "place", "turn", "role", "text", "edit"]
    types = None

    def added() -> Iterator[tuple]:
        """The turns to be inserted before the next letter of another kind."""
        nonlocal at, place, last
        while audit[at : at + 1] == "I":
            last = "assistant" if last == "user" else "user"
            yield conv, place, None, last, "", "I"
            at, place = at + 1, place + 1

    for batch in batches:
        types = types or [batch.schema.field(n).type if n in batch.schema.names else pa.int64() if n == "place" else pa.string() for n in names]
        rows = []
        for key, turn, role, text, letters in zip(*(c.to_pylist() for c in batch.columns)):
            if letters is not None:
                rows += added()
                conv, audit, at, place, last = key, letters, 0, 0, ""
                continue
            rows += added()
            edit, at = audit[at], at + 1
            if edit != "D":
                initial = {"s": "system", "u": "user", "a": "assistant"}[role[0]] if edit == "K" else "assistant" if last == "user" else "user"
                rows.append((key, place, turn, role if edit == "K" else initial, text, edit))
                place, last = place + 1, initial
        yield _batch(rows, names, types)
    if types:
        yield _batch(list(added()), names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``, as ``conv_id`` and ``repaired_sha256``.

    Takes the rows as ``repair_conversations`` returns them, each conversation's in order.
    """
    schema = f"conv_id {_type_of(repaired, 'conv_id')}, repaired_sha256 string"
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_digest, schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, names, types = None, None, ["conv_id", "repaired_sha256"], None
    for batch in batches:
        types, done = [batch.schema.field("conv_id").type, pa.string()], []
        for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                done += [(conv, digest.hexdigest())] if digest else []
                conv, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _batch(done, names, types)
    if digest:
        yield _batch([(conv, digest.hexdigest())], names, types)
