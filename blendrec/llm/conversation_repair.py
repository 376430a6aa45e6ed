"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn. Each turn is kept (K), given another
role (R) or deleted (D), and empty turns can be inserted (I).

The roles and faults of a conversation's turns form its signature. All
distinct signatures are read from the end: conversations that end alike share
the nodes of one automaton, and the cost of repairing the rest and the best
next edit are worked out once for each node and state of the role grammar.

Turns are ordered by turn number (none first), then role, then text. A null
role or text counts as one space. Repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import tee
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendrec.llm.texts import SLICE_BYTES, pa_types, slices

RELABEL, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5

#: A turn in a signature: its role's initial (o: none of them) as a capital if
#: the text is truncated; for blank and duplicate turns the letters after it.
ROLES = "suao"
SYMBOLS = "sbdS" "ucfU" "aegA" "ohiO"
#: Blank and duplicate turns must go, whatever their role.
_SOLVED = "sxxS" "uxxU" "axxA" "oxxO"

# The grammar's states: what the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of a role, where the grammar allows one.
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after an inserted or relabelled turn, which is the user's or the assistant's.
_NEXT = (USER, USER, ASSISTANT, USER)

Node = tuple[tuple[int, str], ...]
#: Past the last turn: the cost to a complete conversation and the next edit, for each state.
END: Node = ((0, ""), (2 * INSERT, "I"), (INSERT, "I"), (0, ""))


@cache
def _step(symbol: str, later: tuple[int, ...]) -> Node:
    """The node in front of one whose costs are ``later``: cost and first of the best edits by state.

    The first edit decides the state that follows, so among equally cheap
    repairs the one whose edits are alphabetically least has the least first edit.
    """
    role, extra = symbol.lower(), KEEP_TRUNCATED if symbol.isupper() else 0

    def here(state: int) -> list[tuple[int, str]]:
        options = [(DELETE + later[state], "D")]
        if symbol != "x":
            options.append((RELABEL + extra + later[_NEXT[state]], "R"))
            if (state, role) in _AFTER:
                options.append((extra + later[_AFTER[state, role]], "K"))
        return options

    costs = [min(here(q))[0] for q in range(4)]
    for _ in range(3):  # more insertions in a row never help
        costs = [min(c, INSERT + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(min(o for o in [*here(q), (INSERT + costs[_NEXT[q]], "I")] if o[0] == costs[q]) for q in range(4))


def solve(reversed_signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """(cost, edits) of each signature; they come back to front and sorted, so that those sharing an end follow each other."""
    nodes: list[tuple[int, Node]] = [(0, END)]  # of every suffix: its least cost, and the node relative to it
    before = ""
    for signature in reversed_signatures:
        shared = len(commonprefix([before, signature]))
        del nodes[shared + 1 :]
        for symbol in signature[shared:]:
            base, node = nodes[-1]
            made = _step(symbol, tuple(c for c, _ in node))
            least = min(c for c, _ in made)
            nodes.append((base + least, tuple((c - least, edit) for c, edit in made)))
        before, at, state, edits = signature, len(signature), START, []
        while at or nodes[0][1][state][1]:
            edit = nodes[at][1][state][1]
            edits.append(edit)
            if edit == "K":
                state = _AFTER[state, signature[at - 1].lower()]
            elif edit != "D":
                state = _NEXT[state]
            at -= edit != "I"
        base, node = nodes[-1]
        yield base + node[START][0], "".join(edits)


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few megabytes of text."""
    types, held, size = pa_types(schema.fields), [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], schema.names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], schema.names)


def _ordered(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, turn, role, text, head, digest): the last four columns order the turns; equal ones are copies."""
    blank_null = [F.coalesce(F.col(f"`{c}`"), F.lit(" ")) for c in (role, text)]
    turns = rows.select(F.col(f"`{conv_id}`").alias("conv"), F.col(f"`{turn}`").alias("turn"), blank_null[0].alias("role"), blank_null[1].alias("text"))
    return turns.withColumns({"head": F.substring("text", 1, 64), "digest": F.md5("text")})


_ORDER = ("conv", "turn", "role", "head", "digest")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of each conversation's signature that lies in this range of sorted turns."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    symbols = np.frombuffer(SYMBOLS.encode(), np.uint8)
    held, conv = None, None

    def row(conv: pa.Array, held: dict) -> pa.RecordBatch:
        values = [[part], [b"".join(held["signature"]).decode()], [held["first"]], [held["last"]], [held["turns"]]]
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([conv, *map(pa.array, values, types)], ["conv", "part", "signature", "first", "last", "turns"])

    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        letters, start = symbols[batch.column(2).to_numpy()].tobytes(), 0
        for i, end in enumerate(runs.run_ends.to_pylist()):
            here = runs.values.slice(i, 1)
            if conv is None or not here.equals(conv):
                if held:
                    yield row(conv, held)
                conv, held = here, {"signature": [], "first": None, "last": None, "turns": 0}
            held["signature"].append(letters[start:end])
            numbers = batch.column(1).slice(start, end - start).drop_null().to_numpy()
            if len(numbers):
                held["turns"] += int((numbers[1:] != numbers[:-1]).sum()) + (held["last"] != numbers[0])
                held["first"], held["last"] = numbers[0] if held["first"] is None else held["first"], numbers[-1]
            start = end
    if held:
        yield row(conv, held)


def _signatures(turns: DataFrame) -> DataFrame:
    """(conv, signature, gaps): the turns are sorted and read in ranges, so several tasks share a busy conversation."""
    initial, last = F.substring("role", 1, 1), F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3)
    copies = Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    repeated = (F.col("fault") != 1) & (F.row_number().over(copies) > 1)
    symbols = turns.select(*_ORDER, role.alias("kind"), fault.alias("fault")).withColumn(
        "symbol", F.col("kind") * 4 + F.when(repeated, 2).otherwise(F.col("fault"))
    )
    tasks, kind = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), turns.schema["conv"].dataType.simpleString()
    pieces = (
        symbols.repartitionByRange(tasks, *_order())
        .sortWithinPartitions(*_order())
        .select("conv", F.col("turn").cast("long").alias("turn"), "symbol")
        .mapInArrow(_pieces, f"conv {kind}, part int, signature string, first long, last long, turns long")
    )
    # A turn number that two pieces share was counted in both.
    span = F.aggregate(
        "pieces",
        F.expr("struct(cast(null as bigint) as first, cast(null as bigint) as last, 0L as turns)"),
        lambda s, p: F.struct(
            F.coalesce(s["first"], p["first"]).alias("first"),
            F.coalesce(p["last"], s["last"]).alias("last"),
            (s["turns"] + p["turns"] - F.coalesce((s["last"] == p["first"]).cast("long"), F.lit(0))).alias("turns"),
        ),
        lambda s: F.coalesce(s["last"] - s["first"] + 1 - s["turns"], F.lit(0)),
    )
    whole = pieces.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", "signature", "first", "last", "turns"))).alias("pieces"))
    return whole.select("conv", F.array_join("pieces.signature", "").alias("signature"), span.alias("gaps"))


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in _ORDER]


def _solved(signatures: DataFrame) -> DataFrame:
    """(reversed, cost, audit) of every distinct signature; tasks take neighbours, which share most nodes."""

    schema = T.StructType.fromDDL("reversed string, cost long, audit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, given = tee(signature for batch in batches for signature in batch.column(0).to_pylist())
        return _batches(((signature, *found) for signature, found in zip(own, solve(given))), schema)

    tasks = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = signatures.select("reversed").distinct().repartitionByRange(tasks, "reversed").sortWithinPartitions("reversed")
    return distinct.mapInArrow(run, schema)


def _audited(turns: DataFrame) -> DataFrame:
    """(conv, found) with the counts, the cost and the edits of each conversation."""
    signatures = _signatures(turns).withColumn("reversed", F.reverse(F.translate("signature", SYMBOLS, _SOLVED)))
    roles = F.translate("signature", SYMBOLS, "".join(r * 4 for r in ROLES))

    def count(fault: int) -> Column:
        return F.regexp_count("signature", F.lit(f"[{SYMBOLS[fault::4]}]")).cast("long")

    illegal = F.length("signature") - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    found = F.struct(
        "gaps", count(1).alias("blank"), count(2).alias("duplicate"), count(3).alias("truncated"), illegal.cast("long").alias("illegal"), "cost", "audit"
    )
    return signatures.join(_solved(signatures), "reversed").select("conv", found.alias("found"))


class _Editor:
    """Applies one conversation's edits to its turns as they come by."""

    names = {USER: "user", ASSISTANT: "assistant"}

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, START

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.edits.startswith("I", self.at):
            self.at, self.state = self.at + 1, _NEXT[self.state]
            yield self.names[self.state], ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "R":
            self.state = _NEXT[self.state]
            yield self.names[self.state], text
        elif edit == "K":
            self.state = _AFTER[self.state, role[0]]
            yield role, text


def _read_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, Iterable[tuple[str, str]]]]:
    """((id, what was found), no turns) where a conversation starts, then (None, repaired turns) for each of its turns."""
    editor = None
    for batch in batches:
        for lo, hi in slices(batch.column(2)):
            for conv, role, text, found in zip(*(c.to_pylist() for c in batch.slice(lo, hi - lo).columns)):
                if found is None:
                    yield None, editor.turn(role, text)
                    continue
                if editor:
                    yield None, editor.inserted()
                editor = _Editor(found["audit"])
                yield (conv, found), ()
    if editor:
        yield None, editor.inserted()


def _with_edits(turns: DataFrame, work: Callable, schema: T.StructType) -> DataFrame:
    """Each conversation's edits, then its turns in order, read as a stream."""
    audited = _audited(turns)
    empty = turns.select(*_ORDER, "text", F.lit(None).cast(audited.schema["found"].dataType).alias("found"))
    heads = audited.select("conv", *(F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in (*_ORDER[1:], "text")), "found")
    first = F.col("found").isNull()
    events = heads.unionByName(empty).repartition("conv").sortWithinPartitions(F.col("conv").asc_nulls_first(), first, *_order()[1:])
    return events.select("conv", "role", "text", "found").mapInArrow(work, schema)


def repair(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, position, role, text): the turns of the repaired conversations, from position 0.

    Conversations of which nothing is left have no rows.
    """

    turns = _ordered(rows, conv_id, turn, role, text)
    schema = T.StructType.fromDDL(f"conv {turns.schema['conv'].dataType.simpleString()}, position long, role string, text string")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, position = None, 0
        for head, left in _read_conversations(batches):
            if head:
                conv, position = head[0], 0
            for turn_ in left:
                yield conv, position, *turn_
                position += 1

    return _with_edits(turns, lambda batches: _batches(repaired(batches), schema), schema).withColumnRenamed("conv", conv_id)


def audit(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers (gaps), blank, duplicate and truncated turns, pairs of
    neighbours whose roles may not follow each other (illegal), the cost and initials of the cheapest edits
    (audit), and a digest of the repaired turns.

    A turn's first fault counts. The edits are as many as the turns, so a
    conversation's audit must fit in a row; its texts need not fit in memory.
    """

    turns = _ordered(rows, conv_id, turn, role, text)
    found = "struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>"
    schema = T.StructType.fromDDL(f"conv {turns.schema['conv'].dataType.simpleString()}, found {found}, repaired_sha256 string")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        last, digest, joint = None, hashlib.sha256(), b""
        for head, left in _read_conversations(batches):
            if head:
                if last:
                    yield *last, digest.hexdigest()
                last, digest, joint = head, hashlib.sha256(), b""
            for role_, text_ in left:
                digest.update(joint + f"{role_}:{text_}".encode())
                joint = b"\n"
        if last:
            yield *last, digest.hexdigest()

    audited = _with_edits(turns, lambda batches: _batches(digests(batches), schema), schema)
    return audited.select(F.col("conv").alias(conv_id), "found.*", "repaired_sha256")
