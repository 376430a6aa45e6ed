"""New factors for users against fixed item factors, without training again.

With the item factors V of a user's n ratings r, the user's factors u solve
(V'V + lambda * n * I) u = V'r, the same equation that training solves in its
last half-step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec import session

#: A user with more ratings than this is summed up in several tasks.
RATINGS_PER_PART = 100_000
_ROWS_AT_ONCE = 2048


def _rows(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _run_sums(batches: Iterator[pa.RecordBatch], terms: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(users, sums of their rows' terms) from rows sorted by their first column, the user."""
    last, held = None, None
    for batch in batches:
        for lo in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(lo, _ROWS_AT_ONCE)
            runs = pc.run_end_encode(part.column(0))
            ends = runs.run_ends.to_numpy()
            users, sums = runs.values, np.add.reduceat(terms(part), np.concatenate([[0], ends[:-1]]), axis=0)
            if last is not None and last[0] == users[0]:
                sums[0] += held[0]
            elif last is not None:
                yield last, held
            if len(users) > 1:
                yield users[:-1], sums[:-1]
            last, held = users[-1:], sums[-1:]
    if last is not None:
        yield last, held


def fold_in_users(model, ratings: DataFrame, reg_param: float | None = None) -> DataFrame:
    """(criterion, id, features) of every user with a rating on a trained item; repeated ratings count repeatedly.

    ``ratings`` holds all ratings of these users. A busy user's equations are
    summed up per part of their ratings, then per user, so no task holds all
    of them. The items' vectors are long, so each rating is sent with one only once.
    """
    user, criteria, rank = model.user, model.criteria, model.params.rank
    n, reg = len(criteria), model.params.reg_param if reg_param is None else reg_param
    session.shared_dir(ratings.sparkSession)
    ratings = ratings.select(user, model.item, *criteria).checkpoint()

    def equations(rows: pa.RecordBatch) -> np.ndarray:
        vectors, given = _rows(rows.column(1)).reshape(-1, n, rank), _rows(rows.column(2))
        products = (vectors[:, :, :, None] * vectors[:, :, None, :]).reshape(len(given), -1)
        return np.hstack([products, (vectors * given[:, :, None]).reshape(len(given), -1), np.ones((len(given), 1))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, sums in _run_sums(batches, equations):
            yield pa.RecordBatch.from_arrays([users, pa.array(list(sums))], ["user", "sums"])

    def solve(terms: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for users, sums in _run_sums(batches, terms):
                left = sums[:, : n * rank * rank].reshape(-1, n, rank, rank) + reg * sums[:, -1, None, None, None] * np.eye(rank)
                found = np.linalg.solve(left, sums[:, n * rank * rank : -1].reshape(-1, n, rank, 1))[..., 0].astype(np.float32)
                for i, criterion in enumerate(criteria):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([criterion] * len(users)), users, pa.array(list(found[:, i]))], ["criterion", "id", "features"]
                    )

        return run

    def with_vectors(rows: DataFrame) -> DataFrame:
        return rows.join(model.item_table(), model.item).select(
            F.col(user).alias("user"),
            F.flatten(F.array(*[f"_item{i}" for i in range(n)])).alias("vectors"),
            F.array(*criteria).alias("given"),
            F.pmod(F.xxhash64(model.item), "_parts").alias("part"),
        )

    kind = ratings.schema[user].dataType.simpleString()
    solved = f"criterion string, id {kind}, features array<float>"
    # At most one user per RATINGS_PER_PART ratings.
    busy = ratings.groupBy(user).agg(F.ceil(F.count("*") / RATINGS_PER_PART).alias("_parts")).where("_parts > 1")
    marked = ratings.join(F.broadcast(busy), user, "left")
    whole, split = with_vectors(marked.where("_parts IS NULL")).drop("part"), with_vectors(marked.where("_parts IS NOT NULL"))
    sums = split.repartition("user", "part").sortWithinPartitions("user", "part").mapInArrow(add_up, f"user {kind}, sums array<double>")
    return (
        whole.repartition("user").sortWithinPartitions("user").mapInArrow(solve(equations), solved)
        .unionByName(sums.repartition("user").sortWithinPartitions("user").mapInArrow(solve(lambda rows: _rows(rows.column(1))), solved))
    )
