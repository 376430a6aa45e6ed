"""Scores of items with their users' generosity taken out.

Each user has a number a and each item a number b that make the sum of
(y - m - a - b)^2 + reg * (a^2 + b^2) over all ratings y smallest, m being
their mean. Without the users' numbers, which follow from the items', this is
a system of linear equations with one unknown per item. It is solved by
conjugate gradients. The (user, item) pairs stay in blocks of users: a step
sends each block its items' numbers and gets back one sum per item, and only
single numbers come to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendrec import session

MAX_STEPS = 200
#: A block has about this many pairs (32 bytes each), or fewer where that would leave parts of the cluster idle.
PAIRS_PER_BLOCK = 4_000_000
_LEAST_PER_BLOCK = 20_000


def _user_numbers(pairs: DataFrame, users: DataFrame, user: str, item: str, values: DataFrame, own: Column, reg: float) -> DataFrame:
    """(user, _a): what is left of each user's sum ``own`` after the items' ``_v``, for each of the user's ratings."""
    taken = pairs.join(values, item).groupBy(user).agg(F.sum(F.col("_n") * F.col("_v")).alias("_taken"))
    return users.join(taken, user).select(user, ((own - F.col("_taken")) / ((1 + reg) * F.col("_nu"))).alias("_a"))


def _in_blocks(pairs: DataFrame, user: str, item: str) -> DataFrame:
    """(_block, _item, _n, _u, _nu) of each pair: all pairs of a user, by its number ``_u`` there, are in one block."""
    n, parallelism = pairs.count(), pairs.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n / PAIRS_PER_BLOCK), min(parallelism, math.ceil(n / _LEAST_PER_BLOCK)))
    placed = pairs.select(F.pmod(F.xxhash64(user), F.lit(blocks)).cast("int").alias("_block"), user, F.col(item).alias("_item"), "_n")
    number = F.dense_rank().over(Window.partitionBy("_block").orderBy(user)) - 1
    total = F.sum("_n").over(Window.partitionBy("_block", user))
    numbered = placed.repartition(blocks, "_block").withColumn("_nu", total).withColumn("_u", number)
    return numbered.where("_item IS NOT NULL").select("_block", "_item", "_n", "_u", "_nu")


def _sums_back(blocks: DataFrame, values: DataFrame, item: str, reg: float) -> DataFrame:
    """(item, _s): the sum over each item's ratings of what the items' ``_v`` make of the users' numbers.

    ``values`` has a row for each block, ``_block``, that an item has ratings in.
    """

    def sums(pairs: pa.Table, given: pa.Table) -> pa.Table:
        at = pc.index_in(pairs["_item"], value_set=given[item]).to_numpy()
        n, u = pairs["_n"].to_numpy(), pairs["_u"].to_numpy()
        taken = np.bincount(u, n * given["_v"].to_numpy()[at])
        back = np.bincount(at, -n * taken[u] / ((1 + reg) * pairs["_nu"].to_numpy()), minlength=len(given))
        return pa.table({item: given[item], "_s": back})

    kind = values.schema[item].dataType.simpleString()
    parts = blocks.groupBy("_block").cogroup(values.groupBy("_block")).applyInArrow(sums, f"{item} {kind}, _s double")
    return parts.groupBy(item).agg(F.sum("_s").alias("_s"))


def adjusted_scores(ratings: DataFrame, user: str, item: str, score: str, reg: float = 0.01, tolerance: float = 1e-5) -> tuple[DataFrame, DataFrame]:
    """((item, n_reviews, mean, adjusted), (user, generosity)) from ratings without nulls; repeated pairs each count.

    ``adjusted`` is m + b. No number is further than ``tolerance`` from the
    exact solution.
    """
    session.shared_dir(ratings.sparkSession)
    mean = ratings.agg(F.avg(score)).first()[0] or 0.0
    pairs = ratings.groupBy(user, item).agg(F.count("*").alias("_n"), F.sum(F.col(score) - mean).alias("_y")).checkpoint()
    users = pairs.groupBy(user).agg(F.sum("_n").alias("_nu"), F.sum("_y").alias("_yu")).checkpoint()
    items = pairs.groupBy(item).agg(F.sum("_n").alias("_ni"), F.sum("_y").alias("_yi")).checkpoint()
    weight = (1 + reg) * F.col("_ni")

    left = F.col("_yi") - F.col("_s")
    alone = users.select(user, (F.col("_yu") / ((1 + reg) * F.col("_nu"))).alias("_a"))
    first = pairs.join(alone, user).groupBy(item).agg(F.sum(F.col("_n") * F.col("_a")).alias("_s"))
    blocks = _in_blocks(pairs, user, item).persist(StorageLevel.MEMORY_AND_DISK)
    places = blocks.groupBy(F.col("_item").alias(item)).agg(F.collect_set("_block").alias("_blocks"))
    state = items.join(first, item).join(places, item).select(
        item, "_blocks", "_ni", F.lit(0.0).alias("x"), left.alias("r"), (left / weight).alias("p")
    ).checkpoint()
    # The equations' rows are dominated by their diagonal, which bounds the error by the largest residual.
    enough = tolerance * (1 - 1 / (1 + reg) ** 2)
    size, worst = state.agg(F.sum(F.col("r") ** 2 / weight), F.max(F.abs(F.col("r") / weight))).first()
    for _ in range(MAX_STEPS):
        if not size or worst <= enough:
            break
        back = _sums_back(blocks, state.select(F.explode("_blocks").alias("_block"), item, F.col("p").alias("_v")), item, reg)
        state = state.join(back, item).withColumn("q", weight * F.col("p") + F.col("_s")).drop("_s").checkpoint()
        step = size / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        before = size
        size, worst = state.agg(F.sum(F.col("r") ** 2 / weight), F.max(F.abs(F.col("r") / weight))).first()
        state = state.withColumn("p", F.col("r") / weight + (size / before) * F.col("p"))
    blocks.unpersist()
    found = state.select(item, F.col("x").alias("_v"))
    generosity = _user_numbers(pairs, users, user, item, found, F.col("_yu"), reg).withColumnRenamed("_a", "generosity")
    scores = items.join(found, item).select(
        item, F.col("_ni").alias("n_reviews"), (mean + F.col("_yi") / F.col("_ni")).alias("mean"), (mean + F.col("_v")).alias("adjusted")
    )
    return scores, generosity
