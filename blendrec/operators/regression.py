"""Least squares per group from sums that are gathered in one pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values count to the thousandth, so their sums are whole numbers and exact.
SCALE = 1000


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction] | None:
    """The only solution of a system of linear equations, or None if there are others."""
    rows = [[*row, value] for row, value in zip(matrix, right, strict=True)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def fit_sums(sums: dict[tuple[int, int], int], n_features: int) -> tuple[list[float] | None, float | None]:
    """(intercept and weights, R squared) from the summed products of all pairs of (1, features, target)."""
    last = n_features + 1

    def total(i: int, j: int) -> Fraction:
        return Fraction(sums[min(i, j), max(i, j)])

    found = solve([[total(i, j) for j in range(last)] for i in range(last)], [total(i, last) for i in range(last)])
    if found is None:
        return None, None
    spread = total(last, last) - total(0, last) ** 2 / total(0, 0)
    left = total(last, last) - sum(b * total(i, last) for i, b in enumerate(found))
    return [float(found[0] / SCALE), *map(float, found[1:])], float(1 - left / spread) if spread else None


def fit_by_group(df: DataFrame, group: str, target: str, features: Sequence[str], weight_names: Sequence[str], count: str = "n_rows") -> DataFrame:
    """(group, count, intercept, weights, r_squared): ordinary least squares of ``target`` on ``features`` in each group.

    Where several fits are equally good (too few rows, a constant feature, or
    one that follows from the others), intercept, weights and r_squared are
    null; r_squared also where the target is constant. This is decided on
    exact sums. Values must be finite and not null.
    """
    terms: list[Column] = [F.lit(1).cast("long"), *(F.round(F.col(c) * SCALE).cast("long") for c in (*features, target))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    # The products of each group's rows are added up in each task before the shuffle.
    sums = df.groupBy(group).agg(*[F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                found, r_squared = fit_sums({(i, j): int(row[f"s{i}_{j}"]) for i, j in pairs}, len(features))
                rows.append([row[group], int(row["s0_0"]), *(found or [None] * (len(features) + 1)), r_squared])
            yield pd.DataFrame(rows, columns=[group, count, "intercept", *weight_names, "r_squared"])

    weights = ", ".join(f"`{w}` double" for w in weight_names)
    return sums.mapInPandas(fit, f"`{group}` {df.schema[group].dataType.simpleString()}, `{count}` bigint, intercept double, {weights}, r_squared double")
