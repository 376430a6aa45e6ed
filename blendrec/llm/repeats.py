"""Which long windows of a corpus occur earlier in it? The shared part of both passage removers.

Windows are first compared in runs that share an anchor, then one at a time
where runs with the same anchor differ. Tasks settle repeats among their own
documents themselves, so that a passage in a third of all documents reaches
the shuffle once per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendrec.llm import windows
from blendrec.llm.texts import id_key, slices, staged, text_key

#: A place packs 23 bits that tell apart texts with one id, the first window's start and the number of windows.
_TAG_SHIFT, _START_SHIFT = 40, 8
_SLICE_BYTES = 1 << 20
_PLACE = pa.struct([("id", pa.int64()), ("at", pa.int64())])
_ROWS = "h long, f long, id long, at long, copies array<struct<id:bigint,at:bigint>>"


@dataclass(frozen=True)
class Units:
    """What windows are made of: ``values`` maps texts to (64-bit values laid end to end, limits of each text)."""

    values: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    #: Does a window that occurs earlier in its own document count as repeated?
    within_documents: bool


def byte_values(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    return windows.BYTE_VALUES[data], np.cumsum([0, *map(len, texts)])


def word_values(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    joined = b" ".join(texts)
    starts, ends = windows.word_spans(joined)
    hasher = windows.Hasher(windows.BYTE_VALUES[np.frombuffer(joined, np.uint8)])
    return hasher.spans(starts, ends), np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))


def unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first window, number of windows) of packed places."""
    return (places >> _START_SHIFT) & 0xFFFFFFFF, places & 0xFF


def settle(h: np.ndarray, f: np.ndarray, ids: np.ndarray, at: np.ndarray, within: bool) -> pa.RecordBatch:
    """Keep the first of equal rows, with the places of its certain repeats in ``copies``.

    Rows come in order of document and place. Without ``within``, repeats in
    the first row's own document share its fate, and stay rows.
    """
    order = np.argsort(h * np.uint64(3) + f, kind="stable")
    h, f, ids, at = h[order], f[order], ids[order], at[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (f[1:] != f[:-1])
    heads = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    if within:
        row, copy = new, (ids != ids[heads][group]) | (at != at[heads][group])
    else:
        copy = ids != ids[heads][group]
        row = ~copy
    counts = np.zeros(len(h), np.int64)
    counts[heads] = np.bincount(group[copy], minlength=len(heads))
    counts = counts[row]
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), mask=np.concatenate([counts == 0, [False]]))
    copies = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(ids[copy]), pa.array(at[copy])], fields=list(_PLACE)))
    return pa.RecordBatch.from_arrays([*(pa.array(x[row].view(np.int64)) for x in (h, f, ids, at)), copies], ["h", "f", "id", "at", "copies"])


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(id, tag, text): texts with the key that places refer to."""
    tag = F.shiftleft(text_key(F.col("text")).bitwiseAND(F.lit((1 << 23) - 1)), _TAG_SHIFT)
    return docs.select(id_key(F.col("doc_id")).alias("id"), tag.alias("tag"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def run_rows(texts: DataFrame, units: Units) -> DataFrame:
    """Every run of windows: anchor hash ``h``, content hash ``f`` and place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch, [("id", "ascending"), ("tag", "ascending")]))
            parts = []
            for lo, hi in slices(batch.column(2), _SLICE_BYTES):
                values, bounds = units.values(batch.column(2).slice(lo, hi - lo).to_pylist())
                h, f, first, count = windows.runs(values, bounds, units.window, units.gram)
                doc = np.searchsorted(bounds, first, "right") - 1
                ids, tags = (batch.column(c).slice(lo, hi - lo).to_numpy()[doc] for c in (0, 1))
                parts.append((h, f, ids, tags | ((first - bounds[doc]) << _START_SHIFT) | count))
            yield settle(*map(np.concatenate, zip(*parts)), units.within_documents)

    return texts.mapInArrow(find, _ROWS)


def window_rows(texts: DataFrame, units: Units) -> DataFrame:
    """Every single window in the runs at ``places``, with a hash of it as ``f``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch, [("id", "ascending"), ("tag", "ascending")]))
            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for doc, tag, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first, count = unpack(np.sort(np.array(places)))
                start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                f = windows.Hasher(units.values([text])[0]).spans(start, start + units.window)
                parts.append((f, np.full(len(f), doc), tag | (start << _START_SHIFT) | 1))
            f, ids, at = map(np.concatenate, zip(*parts))
            yield settle(np.zeros(len(f), np.uint64), f, ids, at, units.within_documents)

    return texts.mapInArrow(find, _ROWS)


def compared(rows: DataFrame, units: Units, key: list[str]) -> DataFrame:
    """(id, at, open): repeated places, and first places (open) whose anchor also has other runs."""
    same = Window.partitionBy(*key).orderBy("id", "at")
    rows = rows.repartition(key[0]).withColumn("first", F.first(F.struct("id", "at")).over(same))
    other = F.lit(False)
    if len(key) > 1:
        anchor = Window.partitionBy("h")
        rows = rows.withColumn("low", F.min("f").over(anchor)).withColumn("high", F.max("f").over(anchor))
        other = F.col("low") != F.col("high")
    repeated = F.col("id") != F.col("first.id")
    if units.within_documents:
        repeated |= F.col("at") != F.col("first.at")
    own = F.when(repeated | other, F.array(F.struct("id", "at")))
    return (
        rows.select((~repeated).alias("open"), own.alias("own"), "copies")
        .where("own is not null or copies is not null")
        .select(F.explode(F.array(F.struct(F.col("open"), F.col("own").alias("places")), F.struct(F.lit(False).alias("open"), F.col("copies").alias("places")))).alias("x"))
        .select("x.open", F.explode("x.places").alias("p"))
        .select("p.id", "p.at", "open")
    )


def by_document(places: DataFrame) -> DataFrame:
    """All places of each text; no more than it has windows."""
    tag = F.col("at").bitwiseAND(F.lit(((1 << 23) - 1) << _TAG_SHIFT))
    return places.groupBy("id", tag.alias("tag")).agg(F.collect_list("at").alias("places"))


def repeated_places(docs: DataFrame, units: Units) -> DataFrame:
    """(id, tag, text, places): every text with its windows that occur earlier in the corpus.

    Documents are in order of id; a null id is lowest, and different texts
    with one id follow each other. Rows equal in both are one document.
    """
    texts = keyed_texts(docs)
    runs = staged(compared(run_rows(texts, units), units, ["h", "f"]), "repeated-runs")
    unclear = texts.join(by_document(runs.where("open")), ["id", "tag"])
    single = compared(window_rows(unclear, units), units, ["f"])
    repeated = runs.where("not open").select("id", "at").unionAll(single.select("id", "at"))
    return texts.join(by_document(repeated), ["id", "tag"], "left")


def covered(places: list[int] | None, total: int, units: Units) -> np.ndarray:
    """A flag for each unit of a text: does a repeated window cover it?"""
    first, count = unpack(np.array(places or [], np.int64))
    return windows.covered_units(first, count + units.window - 1, total)


def original_id(key: str = "id"):
    """The doc_id that a key stands for."""
    return F.when(F.col(key) != F.lit(-(2**63)), F.col(key))
