"""One explicit-feedback ALS model per rating criterion, and scoring with both blends.

Training uses MLlib's alternating least squares with regularisation scaled by
each user's or item's rating count. Scoring does not chain one MLlib
transform per criterion (two joins each); the per-criterion factors are merged
into one user table and one item table, so a batch of pairs is scored with two
joins in all and the dot products are built-in array expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendrec import session
from blendrec.operators.blend import observed_blend, predicted_blend, scored_columns
from blendrec.operators.prepare import dense_index
from blendrec.spec import (
    ALS_MAX_ITER,
    ALS_RANK,
    ALS_REG_PARAM,
    CRITERIA,
    DEFAULT_WEIGHTS,
    ITEM,
    OBSERVED_BLEND,
    PREDICTED_BLEND,
    SEED,
    USER,
    prediction_col,
    validate_weights,
)

INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class ALSParams:
    rank: int = ALS_RANK
    max_iter: int = ALS_MAX_ITER
    reg_param: float = ALS_REG_PARAM
    seed: int = SEED
    num_blocks: int | None = None


def _als(rating: str, params: ALSParams, num_blocks: int) -> ALS:
    return ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        seed=params.seed,
        implicitPrefs=False,
        nonnegative=False,
        userCol="_user",
        itemCol="_item",
        ratingCol=rating,
        coldStartStrategy="drop",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )


# A checkpoint of the factors lets the shuffle files of the iterations before it go.
CHECKPOINT_INTERVAL = 2
ROWS_PER_BLOCK = 20_000
# A block of this many ratings (12 bytes each) still fits a task's memory.
MOST_PER_BLOCK = 16_000_000


def _num_blocks(rows: int, parallelism: int, fits: int = 1) -> int:
    """Enough blocks to spread the work, but not so many that small inputs pay
    for idle tasks: about ROWS_PER_BLOCK ratings per block, in twice as many
    blocks as the cluster runs tasks, or more once blocks reach MOST_PER_BLOCK.

    Every half-step copies a user's or item's factors to each block with one of
    its ratings. So ``fits`` that run side by side share that many blocks."""
    return max(1, min(math.ceil(rows / ROWS_PER_BLOCK), math.ceil(2 * parallelism / fits)), math.ceil(rows / MOST_PER_BLOCK))


def _id_codes(training: DataFrame, key: str, lo: int | str | None, hi: int | str | None) -> DataFrame | None:
    """ALS needs 32-bit ids. Whole numbers are used as they are when they fit;
    larger ones and texts are given dense codes."""
    if lo is None or (not isinstance(lo, str) and lo >= 0 and hi <= INT_MAX):
        return None
    return dense_index(training, key, "_code").select(key, F.col("_code").cast("int"))


def _with_code(df: DataFrame, key: str, name: str, codes: DataFrame | None) -> DataFrame:
    if codes is None:
        return df.withColumn(name, F.col(key).cast("int"))
    return df.join(codes.withColumnRenamed("_code", name), key)


def _factors(factors: DataFrame, key: str, codes: DataFrame | None) -> DataFrame:
    """(id, features) with the ids that the training rows have."""
    if codes is None:
        return factors.select(F.col("id").cast("long").alias("id"), "features")
    return factors.join(codes, factors["id"] == codes["_code"]).select(F.col(key).alias("id"), "features")


def _dot(u: Column, v: Column) -> Column:
    """Dot product of two float arrays, accumulated in double."""
    prods = F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


@dataclass(frozen=True)
class FactorModel:
    """Scores pairs with the factors of one model per criterion; immutable, scoring returns new frames.

    Where the factors come from is up to the subclasses.
    """

    criteria: tuple[str, ...]
    weights: dict[str, float]
    params: ALSParams = field(default_factory=ALSParams, kw_only=True)
    user: str = field(default=USER, kw_only=True)
    item: str = field(default=ITEM, kw_only=True)
    _tables: dict = field(default_factory=dict, compare=False, repr=False, kw_only=True)

    def user_factors(self, criterion: str) -> DataFrame:
        """(id, features) of one criterion's users."""
        raise NotImplementedError

    def item_factors(self, criterion: str) -> DataFrame:
        """(id, features) of one criterion's items."""
        raise NotImplementedError

    def factors(self) -> DataFrame:
        """(criterion, side, id, features) of every model; ids are texts if either key is one."""
        sides = {"user": self.user_factors, "item": self.item_factors}
        parts = [(c, side, get(c)) for c in self.criteria for side, get in sides.items()]
        as_text = any(isinstance(f.schema["id"].dataType, T.StringType) for _, _, f in parts)
        out = None
        for c, side, f in parts:
            key = F.col("id").cast("string") if as_text else F.col("id")
            part = f.select(F.lit(c).alias("criterion"), F.lit(side).alias("side"), key.alias("id"), "features")
            out = part if out is None else out.unionByName(part)
        return out

    def _merged(self, side: str, key: str) -> DataFrame:
        """One row per id with one feature column per criterion (``_user0``... or
        ``_item0``...), built with one group-by over the union of the criteria's
        factors. Every scoring uses it, so it is written to the shared folder
        once and takes no executor memory."""
        if side in self._tables:
            return self._tables[side]
        get = self.user_factors if side == "user" else self.item_factors
        tagged = None
        for i, c in enumerate(self.criteria):
            f = get(c).select(F.col("id").alias(key), F.struct(F.lit(i).alias("i"), F.col("features").alias("f")).alias("_e"))
            tagged = f if tagged is None else tagged.unionByName(f)
        packed = tagged.groupBy(key).agg(F.sort_array(F.collect_list("_e")).alias("_es"))
        merged = packed.select(key, *[F.col("_es")[i]["f"].alias(f"_{side}{i}") for i in range(len(self.criteria))])
        session.shared_dir(merged.sparkSession)
        self._tables[side] = merged.checkpoint()
        return self._tables[side]

    def user_table(self) -> DataFrame:
        return self._merged("user", self.user)

    def item_table(self) -> DataFrame:
        return self._merged("item", self.item)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction_<criterion>`` (float, unclipped) to pairs whose user and beer
        were both trained; other pairs are dropped (cold start)."""
        joined = pairs.join(self.user_table(), self.user).join(self.item_table(), self.item)
        preds = [
            _dot(F.col(f"_user{i}"), F.col(f"_item{i}")).cast("float").alias(prediction_col(c))
            for i, c in enumerate(self.criteria)
        ]
        return joined.select(*pairs.columns, *preds)

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Score pairs: predictions, observed blend (when the ratings are present) and
        predicted blend, in the order user, beer, first prediction, observed blend,
        other predictions, predicted blend."""
        scored = self.predict(pairs)
        has_ratings = all(c in pairs.columns for c in self.weights)
        if has_ratings:
            scored = observed_blend(scored, self.weights)
        scored = predicted_blend(scored, {c: self.weights[c] for c in self.criteria if c in self.weights})
        cols = scored_columns(self.criteria, self.user, self.item)
        return scored.select(*[c for c in cols if c in scored.columns])


@dataclass(frozen=True)
class MultiCriteriaModel(FactorModel):
    """The models as MLlib fitted them, with the codes it knows the ids by."""

    models: dict[str, ALSModel]
    user_codes: DataFrame | None = None
    item_codes: DataFrame | None = None

    def user_factors(self, criterion: str) -> DataFrame:
        return _factors(self.models[criterion].userFactors, self.user, self.user_codes)

    def item_factors(self, criterion: str) -> DataFrame:
        return _factors(self.models[criterion].itemFactors, self.item, self.item_codes)


class MultiCriteriaALS:
    """Estimator: one independent ALS per criterion on the same training rows.

    ``user`` and ``item`` name the key columns, which hold whole numbers or
    texts. Texts are compared exactly.
    """

    def __init__(
        self, weights: Mapping[str, float] = DEFAULT_WEIGHTS, params: ALSParams = ALSParams(), user: str = USER, item: str = ITEM
    ):
        self.weights = validate_weights(weights)
        self.criteria = tuple(self.weights)
        self.params = params
        self.user, self.item = user, item

    def fit(self, training: DataFrame) -> MultiCriteriaModel:
        """Fit the models on one persisted copy of the training rows.

        Blend weights play no part in training.
        """
        spark = training.sparkSession
        session.shared_dir(spark)
        user, item = self.user, self.item
        data = training.select(user, item, *self.criteria).persist(StorageLevel.MEMORY_AND_DISK)
        kept = [data]
        try:
            rows, *ends = data.agg(F.count("*"), F.min(user), F.max(user), F.min(item), F.max(item)).first()
            num_blocks = self.params.num_blocks or _num_blocks(rows, spark.sparkContext.defaultParallelism, len(self.criteria))
            user_codes, item_codes = _id_codes(data, user, *ends[:2]), _id_codes(data, item, *ends[2:])
            coded = _with_code(_with_code(data, user, "_user", user_codes), item, "_item", item_codes)
            coded = coded.select("_user", "_item", *self.criteria)
            if user_codes is not None or item_codes is not None:
                # Looked up once, not by every fit.
                coded = coded.persist(StorageLevel.MEMORY_AND_DISK)
                kept.append(coded)
                coded.count()
            # The fits are independent jobs over the same persisted rows; running
            # them side by side fills the gaps between each fit's short stages.
            with ThreadPoolExecutor(max_workers=len(self.criteria)) as pool:
                fitted = pool.map(lambda c: _als(c, self.params, num_blocks).fit(coded), self.criteria)
                models = dict(zip(self.criteria, fitted))
        finally:
            for table in kept:
                table.unpersist()
        return MultiCriteriaModel(
            self.criteria, dict(self.weights), models, user_codes, item_codes, params=self.params, user=user, item=item
        )


def fit_criterion(
    training: DataFrame, rating: str, params: ALSParams = ALSParams(), user: str = USER, item: str = ITEM
) -> MultiCriteriaModel:
    """Fit a single criterion's model."""
    return MultiCriteriaALS({rating: DEFAULT_WEIGHTS.get(rating, 1.0)}, params, user, item).fit(training)


def rmse_by_target(scored: DataFrame, criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """RMSE of each criterion's prediction against its rating, and of the predicted
    blend against the observed blend, over the same scored rows."""
    targets = [(c, F.col(prediction_col(c)).cast("double"), F.col(c)) for c in criteria]
    targets.append(("blend", F.col(PREDICTED_BLEND), F.col(OBSERVED_BLEND)))
    aggs = [F.count("*").alias("n_rows")]
    aggs += [F.sqrt(F.avg(F.pow(p - o, 2))).alias(f"_r{i}") for i, (_, p, o) in enumerate(targets)]
    row = scored.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"_r{i}").alias("rmse")) for i, (t, _, _) in enumerate(targets)])
    return row.select("n_rows", F.explode(entries).alias("e")).select("e.target", "n_rows", "e.rmse")
