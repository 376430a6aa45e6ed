"""Pack tokenized documents into training sequences by harmonic classes.

Documents are cut into full sequences and a tail. A tail is cut into pieces
whose lengths are the capacity divided by a whole number: pieces of class j
fill a sequence in lots of exactly j, whichever documents they come from, so
every worker cuts and numbers its pieces on its own.
"""

from __future__ import annotations

import zlib

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendrec.llm import tokens
from blendrec.llm.texts import field, map_texts, staged

CAPACITY = 1024
#: Ends every document.
END_ID = 0


def piece_lengths(n_tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Cut a document: full sequences first, then reciprocal parts of one."""
    lengths = [capacity] * (n_tokens // capacity)
    rest = n_tokens % capacity
    while rest:
        part = rest if rest * rest <= capacity else capacity // -(-capacity // rest)
        lengths.append(part)
        rest -= part
    return lengths


def cut(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document, numbered by worker and class."""
    piece = "start:bigint,length:bigint,ids_crc32:bigint,slot:bigint" + (",ids:binary" if with_ids else "")
    end = end_id.to_bytes(4, "little")

    def start():
        encoder, used = tokens.encoder(vocabulary), {}

        def work(texts: list) -> tuple:
            totals, pieces = [], []
            for ids in encoder.encode(texts):
                ids += end
                totals.append(len(ids) // 4)
                own, at = [], 0
                for length in piece_lengths(len(ids) // 4, capacity):
                    part = ids[4 * at : 4 * (at + length)]
                    slot = used[length] = used.get(length, -1) + 1
                    own.append((at, length, zlib.crc32(part), slot, *([part] if with_ids else [])))
                    at += length
                pieces.append(own)
            return totals, pieces, [TaskContext.get().partitionId()] * len(texts)

        return work

    results = [field("doc_tokens", "long"), field("pieces", f"array<struct<{piece}>>"), field("worker", "int")]
    cuts = map_texts(docs, ["doc_id"], results, start)
    return cuts.select("doc_id", "doc_tokens", "worker", F.explode("pieces").alias("p")).select("doc_id", "doc_tokens", "worker", "p.*")


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Place every token of every document in sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, start (in its document), length,
    ids_crc32, doc_tokens, sequence_id and offset (in its sequence), and with
    ``with_ids`` the ids as little-endian unsigned 32-bit binary. Each class
    leaves at most one unfilled sequence in the whole corpus, and these are
    merged. Null and empty texts are a single end id; rows with null or
    repeated ids are packed like any other; no documents give no rows.
    """
    pieces = staged(cut(docs, vocabulary, capacity, end_id, with_ids), "pieces")
    by_worker = pieces.groupBy("length", "worker").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_worker.select("length", "worker", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row per class, whatever the size of the corpus.
    totals = {r.length: r.n for r in by_worker.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    classes = docs.sparkSession.createDataFrame(sequence_plan(totals, capacity), "length long, per_sequence long, first long, full long, last_sequence long, last_offset long")
    place = F.col("before") + F.col("slot")
    numbered = (
        pieces.join(offsets, ["length", "worker"])
        .join(F.broadcast(classes), "length")
        .withColumn("_bin", F.floor(place / F.col("per_sequence")))
        .withColumn("_at", place % F.col("per_sequence") * F.col("length"))
    )
    full = F.col("_bin") < F.col("full")
    return numbered.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.when(full, F.col("first") + F.col("_bin")).otherwise(F.col("last_sequence")).alias("sequence_id"),
        F.when(full, F.col("_at")).otherwise(F.col("last_offset") + F.col("_at")).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def sequence_plan(totals: dict[int, int], capacity: int) -> list[tuple]:
    """Number each class's sequences and merge the classes' unfilled last ones.

    Rows: (piece length, pieces per sequence, first sequence, full sequences,
    sequence of the remaining pieces, their offset in it).
    """
    rows, first, rest = [], 0, []
    for length, n in sorted(totals.items()):
        per = capacity // length
        rows.append([length, per, first, n // per])
        first += n // per
        rest.append((n % per * length, len(rows) - 1))
    open_sequences: list[int] = []
    for size, row in sorted(rest, reverse=True):
        k = next((i for i, used in enumerate(open_sequences) if used + size <= capacity), len(open_sequences))
        if k == len(open_sequences):
            open_sequences.append(0)
        rows[row] += [first + k, open_sequences[k]]
        open_sequences[k] += size
    return [tuple(r) for r in rows]
