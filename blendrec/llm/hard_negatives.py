"""Mine hard negatives: rows of another label that score almost as high as a positive.

Vectors lie in blocks along a Hilbert curve, so a block holds near neighbours.
A zone map keeps the least and greatest value of each dimension in a block.
Interval arithmetic on it bounds the scores that an anchor can reach there,
and an anchor reads only the blocks that can hold one of its positives or a
score within one of its windows. Nothing is approximate.

Components count as floor(256 * x), and a score is an inner product of these
whole numbers, exact up to 2^53. Rows without an id, a label or a vector, or
with a null or non-finite component, take no part. Shorter vectors are filled
up with zeros. Ids are expected to be unique; a repeated row is a candidate of
its own, but no positive or negative of its own id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendrec.llm.texts import staged

#: Rows of a block, zone maps compared at once, and anchors scored at once.
BLOCK_ROWS, ZONES_AT_ONCE, ANCHORS_AT_ONCE = 4096, 4096, 256
#: Bits of each dimension in a place on the curve.
CURVE_BITS = 4

RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on the Hilbert curve through a grid of 2^bits cells a side, as sortable bytes.

    Each level of the curve is a mirrored and turned copy of the one above;
    undoing this from the top level down and reading the cell numbers as a
    Gray code gives the place.
    """
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in x:
            mirrored = (axis >> np.uint32(level)) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ axis) & below).astype(np.uint32)
            x[0] ^= np.where(mirrored, below, swap).astype(np.uint32)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint32(level)) & 1 == 1, (1 << level) - 1, 0).astype(np.uint32)
    x ^= turn
    planes = [(x >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)]
    return [k.tobytes() for k in np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)]


def _whole(vector: Column, kind: T.DataType) -> Column:
    """floor(256 * x) of every component, in the type of the components, which can hold it."""
    scaled = F.transform(vector, lambda x: x.cast("double") * 256)
    # Numbers from 2^52 on are whole already.
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)).cast(kind)


def _valid(rows: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector) of the rows that take part."""
    named = rows.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).select("id", "label", _whole(F.col("v"), rows.schema[vector].dataType).alias("vector"))


def write_blocks(rows: DataFrame) -> DataFrame | None:
    """Write (id, label, vector, block) along the Hilbert curve to the shared folder; None if there are no rows."""
    size = F.size("vector")
    n, short, width, least, most = rows.agg(F.count("*"), F.min(size), F.max(size), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if not n:
        return None
    if short < width:
        zeros = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(width) - size)
        rows = rows.withColumn("vector", F.concat("vector", zeros))
    low, step = least or 0, ((most or 0) - (least or 0)) / (1 << CURVE_BITS) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((_matrix(batch.column(2)) - low) / step, 0, (1 << CURVE_BITS) - 1)
            keys = hilbert_keys(cells) if width else [b""] * len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "place"])

    placed = rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("place", T.BinaryType())]))
    tasks = max(1, min(math.ceil(n / BLOCK_ROWS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    ordered = placed.repartitionByRange(tasks, "place", "id").sortWithinPartitions("place", "id")
    return staged(ordered.select("id", "label", "vector", F.floor(F.monotonically_increasing_id() / BLOCK_ROWS).alias("block")), "vector-blocks")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """(block, low, high): the range of each dimension in a block, or in parts of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]][: len(own)])
            if len(starts):
                ends = [pa.array(list(f.reduceat(vectors, starts, axis=0))) for f in (np.minimum, np.maximum)]
                yield pa.RecordBatch.from_arrays([pa.array(own[starts]), *ends], ["block", "low", "high"])

    return staged(blocks.select("block", "vector").mapInArrow(run, "block long, low array<double>, high array<double>"), "zone-maps")


def _meet(held: DataFrame, anchors: DataFrame, work: Callable[[pa.Table, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Let anchors stream past the rows held at their meeting point ``at``; a task holds one point's rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, rows, table = None, [], None
        for batch in batches:
            at, is_anchor = batch.column("at").to_numpy(), batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((at[1:] != at[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(at)]):
                if lo < hi and not is_anchor[lo]:
                    rows, table = [*(rows if at[lo] == here else []), batch.slice(lo, hi - lo)], None
                    here = at[lo]
                elif lo < hi and at[lo] == here:
                    table = table or pa.Table.from_batches(rows).combine_chunks()
                    for first in range(lo, hi, ANCHORS_AT_ONCE):
                        yield from work(table, batch.slice(first, min(hi - first, ANCHORS_AT_ONCE)))

    both = held.withColumn("is_anchor", F.lit(False)).unionByName(anchors.withColumn("is_anchor", F.lit(True)), allowMissingColumns=True)
    return both.repartition("at").sortWithinPartitions("at", "is_anchor").mapInArrow(run, schema)


def _column(table: pa.Table, name: str) -> pa.Array:
    return table.column(name).combine_chunks() if isinstance(table, pa.Table) else table.column(name)


def _blocks_to_read(anchors: DataFrame, zones: DataFrame) -> DataFrame:
    """The anchors once for each block (``at``) whose bounds reach into one of their windows, lists of ``least`` and ``most`` scores."""

    def choose(table: pa.Table, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        low, high, blocks = _matrix(_column(table, "low")), _matrix(_column(table, "high")), _column(table, "block").to_numpy()
        vectors = _matrix(part.column("vector"))
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        found = []
        for i, (lows, highs) in enumerate(zip(part.column("least").to_pylist(), part.column("most").to_pylist())):
            reached = [(most[i] >= a) & (least[i] <= b) for a, b in zip(lows, highs)]
            found.append(np.unique(blocks[np.any(reached, axis=0)]) if reached else [])
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "blocks"])

    points = max(1, math.ceil(zones.count() / ZONES_AT_ONCE))
    held = zones.withColumn("at", F.pmod(F.xxhash64("block"), F.lit(points)))
    asking = anchors.select("id", "vector", "least", "most", F.explode(F.expr(f"sequence(0L, {points - 1}L)")).alias("at"))
    chosen = _meet(held, asking, choose, "id long, blocks array<long>")
    return anchors.drop("least", "most").join(chosen.select("id", F.explode("blocks").alias("at")), "id")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores above minus infinity, ties by smaller id."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _scores(table: pa.Table, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores, ids of the block, whether labels are equal); an anchor does not meet its own id."""
    ids, own = _column(table, "id").to_numpy(), part.column("id").to_numpy()
    scores = _matrix(part.column("vector")) @ _matrix(_column(table, "vector")).T
    scores[own[:, None] == ids] = -np.inf
    labels, mine = (c.to_numpy(zero_copy_only=False) for c in (_column(table, "label"), part.column("label")))
    return scores, ids, mine[:, None] == labels


def _positives(blocks: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """(id, positives): each anchor's ``k`` highest other rows of its label in the blocks that it meets."""

    def search(table: pa.Table, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores, ids, same = _scores(table, part)
        row, column = _best(np.where(same, scores, -np.inf), ids, k)
        yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(scores[row, column]), pa.array(ids[column])], ["id", "score", "positive"])

    found = _meet(blocks.withColumnRenamed("block", "at"), anchors, search, "id long, score double, positive long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "positive"))
    best = found.withColumn("place", place).where(F.col("place") <= k)
    return best.groupBy("id").agg(F.collect_list(F.struct("positive", "score")).alias("positives"))


def mine(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its ``n_positives`` best rows of the same label.
    For each of them, the ``n_negatives`` best rows of other labels are
    returned that score at most as high, and at least ``percent`` percent of
    it. Higher scores come first, ties by smaller id. ``is_anchor`` is a
    condition on the id, named ``id``.
    """
    blocks = write_blocks(_valid(rows, vec_id, vector, label))
    if blocks is None:
        return rows.sparkSession.createDataFrame([], RESULT)
    zones = zone_maps(blocks)
    anchors = blocks.where(is_anchor).dropDuplicates(["id"])

    # The block that an anchor lies in shows what its positives score at least.
    at_home = _positives(blocks, anchors.withColumnRenamed("block", "at"), n_positives)
    sure = F.when(F.size("positives") >= n_positives, F.array_min("positives.score")).otherwise(float("-inf"))
    anchors = anchors.drop("block")
    wanting = anchors.join(at_home, "id", "left").withColumns({"least": F.array(F.coalesce(sure, F.lit(float("-inf")))), "most": F.array(F.lit(float("inf")))})
    positives = staged(_positives(blocks, _blocks_to_read(wanting.drop("positives"), zones), n_positives), "positives")

    windows = anchors.join(positives, "id").withColumns({
        "least": F.transform("positives", lambda p: F.ceil(p["score"] * percent / 100).cast("double")),
        "most": F.col("positives.score"),
    })

    def search(table: pa.Table, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores, ids, same = _scores(table, part)
        scores[same] = -np.inf
        given = part.column("positives").to_pylist()
        for i in range(n_positives):
            own = np.array([p[i]["score"] if i < len(p) else np.nan for p in given])
            fits = (scores * 100 >= own[:, None] * percent) & (scores <= own[:, None])
            row, column = _best(np.where(fits, scores, -np.inf), ids, n_negatives)
            values = [np.array([given[r][i]["positive"] for r in row], np.int64), ids[column], own[row], scores[row, column]]
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), *map(pa.array, values)], ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = _meet(
        blocks.withColumnRenamed("block", "at"), _blocks_to_read(windows, zones), search,
        "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long"), F.col("negative_score").cast("long")
    )
