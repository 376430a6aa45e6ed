"""Which items do the same users like and dislike alike?"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Scores closer than this to their user's mean show neither liking nor disliking.
NO_OPINION = 1e-9
#: A user with more items than this is compared in several tasks.
ITEMS_PER_CHUNK = 256
#: A task holds the scores of two blocks of items, each of about this many.
SCORES_PER_BLOCK = 2_000_000
#: Pairs that a task adds up at once; those of a single item stay together.
PAIRS_AT_ONCE = 2_000_000


def deviations(scores: DataFrame, user: str, item: str, score: str) -> DataFrame:
    """(user, item, deviation, _chunks): how far each item's mean score by a user lies from the user's mean over all items."""
    rated = scores.groupBy(user, item).agg(F.avg(score).alias("_score"))
    means = rated.groupBy(user).agg(F.avg("_score").alias("_mean"), F.ceil(F.count("*") / ITEMS_PER_CHUNK).cast("int").alias("_chunks"))
    off = F.col("_score") - F.col("_mean")
    return rated.join(means, user).select(user, item, F.when(F.abs(off) > NO_OPINION, off).otherwise(0.0).alias("deviation"), "_chunks")


def _added_up(least_shared: int, item_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from the users of two blocks of items to the sums of the blocks' item pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        users = pa.Table.from_batches(held).combine_chunks()
        one_block = users["one_block"][0].as_py()
        sides = [users[c].combine_chunks() for c in ("first", "second")]
        n1, n2 = (pc.list_value_length(side).to_numpy(zero_copy_only=False).astype(np.int64) for side in sides)
        (i1, d1), (i2, d2) = (side.flatten().flatten() for side in sides)
        items = pa.concat_arrays([i1, i2]).dictionary_encode()
        codes = items.indices.to_numpy().astype(np.int64)
        # Scores of the first block by item, each with the place of its user's scores of the second.
        a, b = codes[: len(i1)], codes[len(i1) :]
        order = np.argsort(a, kind="stable")
        a, d1, d2 = a[order], d1.to_numpy()[order], d2.to_numpy()
        sizes, places = (np.repeat(x, n1)[order] for x in (n2, np.cumsum(n2) - n2))
        stops = np.append(np.flatnonzero(np.diff(a)) + 1, len(a))
        ends = np.cumsum(sizes)
        lo = done = 0
        while lo < len(a):
            fits = np.searchsorted(ends[stops - 1], done + PAIRS_AT_ONCE, "right")
            hi = stops[max(fits - 1, np.searchsorted(stops, lo, "right"))]
            n = sizes[lo:hi]
            second = np.arange(n.sum()) + np.repeat(places[lo:hi] - np.cumsum(n) + n, n)
            pairs, products = np.repeat(a[lo:hi], n) << 32 | b[second], np.repeat(d1[lo:hi], n) * d2[second]
            if one_block:
                once = np.repeat(a[lo:hi], n) < b[second]
                pairs, products = pairs[once], products[once]
            lo, done = hi, ends[hi - 1]
            if not len(pairs):
                continue
            order = np.argsort(pairs, kind="stable")
            pairs = pairs[order]
            starts = np.append(0, np.flatnonzero(np.diff(pairs)) + 1)
            shared = np.diff(np.append(starts, len(pairs)))
            enough = shared >= least_shared
            found, sums = pairs[starts[enough]], np.add.reduceat(products[order], starts)[enough]
            ids = [items.dictionary.take(pa.array(x)).cast(item_type) for x in (found >> 32, found & 0xFFFFFFFF)]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(sums), pa.array(shared[enough])], ["i1", "i2", "product", "n_shared"])

    return run


def shared_pairs(deviating: DataFrame, user: str, item: str, least_shared: int = 1) -> DataFrame:
    """(a, b, product, n_shared): item pairs a < b with the summed products of their common users' deviations.

    Items are dealt into blocks, and each pair of blocks goes to one task with
    the scores of the users who know both. So a score is sent once for each
    block, not once for each other item of its user, and the pairs of one busy
    user are found by many tasks.
    """
    n, chunks = deviating.agg(F.count("*"), F.max("_chunks")).first()
    side_by_side = math.isqrt(2 * deviating.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, math.ceil(n / SCORES_PER_BLOCK), min(chunks or 1, side_by_side))
    own = F.pmod(F.xxhash64(item), F.lit(blocks)).cast("int")
    parts = deviating.groupBy(F.col(user).alias("u"), own.alias("block")).agg(F.collect_list(F.struct(F.col(item).alias("i"), F.col("deviation").alias("d"))).alias("scores"))
    first = parts.select("u", F.col("block").alias("lo"), F.col("scores").alias("first"))
    second = parts.select("u", F.col("block").alias("hi"), F.col("scores").alias("second"))
    tile = (F.col("hi") * (F.col("hi") + 1) / 2 + F.col("lo")).cast("int")
    met = first.join(second, "u").where("lo <= hi").repartitionById(blocks * (blocks + 1) // 2, tile)
    kind = deviating.schema[item].dataType
    pairs = met.select((F.col("lo") == F.col("hi")).alias("one_block"), "first", "second").mapInArrow(
        _added_up(least_shared, to_arrow_type(kind)), f"i1 {kind.simpleString()}, i2 {kind.simpleString()}, product double, n_shared long"
    )
    return pairs.select(F.least("i1", "i2").alias("a"), F.greatest("i1", "i2").alias("b"), "product", "n_shared")


def similar_items(scores: DataFrame, user: str, item: str, score: str, top_n: int = 10, least_shared: int = 3) -> DataFrame:
    """(item, position, similar_<item>, similarity, n_shared): each item's ``top_n`` most similar ones, best first.

    The similarity of two items is the cosine between their users' deviations
    from their own mean scores, rounded to nine decimals. Only items with at
    least ``least_shared`` common users and a similarity above 0 are listed;
    equal ones are ordered by id. Scores and keys must not be null.
    """
    deviating = deviations(scores, user, item, score)
    lengths = deviating.groupBy(item).agg(F.sqrt(F.sum(F.col("deviation") * F.col("deviation"))).alias("length")).where("length > 0")
    # With deviations in shares of their item's length, the summed products are the cosines.
    shares = deviating.join(lengths, item).withColumn("deviation", F.col("deviation") / F.col("length"))
    pairs = shared_pairs(shares, user, item, least_shared).withColumn("similarity", F.round("product", 9)).where("similarity > 0")
    both = F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("like")), F.struct(F.col("b").alias("of"), F.col("a").alias("like")))
    directed = pairs.select(F.explode(both).alias("p"), "similarity", "n_shared").select("p.of", "p.like", "similarity", "n_shared")
    best = Window.partitionBy("of").orderBy(F.col("similarity").desc(), "like")
    return (
        directed.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= top_n)
        .select(F.col("of").alias(item), "position", F.col("like").alias(f"similar_{item}"), "similarity", "n_shared")
    )
