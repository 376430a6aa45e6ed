"""Expressions over rating columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from blendrec.spec import RATING_SCALE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_given(c: str | Column, numeric: bool = True) -> Column:
    """True when a value is present: not null and, for numbers, not NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col) if numeric else col.isNotNull()


def all_given(numeric: Iterable[str], other: Iterable[str] = ()) -> Column:
    """True when every numeric column is non-null and not NaN and every other column is non-null."""
    conds = [F.col(c).isNotNull() for c in other]
    conds += [is_given(c) for c in numeric]
    return reduce(lambda a, b: a & b, conds)


def weighted_sum(weights: Mapping[str, float], column_of=lambda c: c) -> Column:
    """Sum of weight * column over the mapping, added left to right in its order.

    The weights enter as double literals, so the sum is in double precision
    and is neither normalised nor clipped.
    """
    terms = [_col(column_of(c)).cast("double") * F.lit(float(w)) for c, w in weights.items()]
    return reduce(lambda a, b: a + b, terms)


def off_scale(c: str) -> Column:
    """True for a present rating that is not 1.0, 1.5, ..., 5.0."""
    return is_given(c) & ~F.col(c).isin(*RATING_SCALE)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def split_threshold(fraction: float) -> str:
    """Eight hex digits t such that a uniform 32-bit hash prefix is below t with the given probability."""
    if not 0.0 < fraction < 1.0:
        raise ValueError("fraction must lie strictly between 0 and 1")
    return format(math.ceil(fraction * 16**8), "08x")


def keyed_training_flag(seed: int, fraction: float, *keys: str) -> Column:
    """Repeatable train flag from the MD5 of 'seed|key1|key2...'.

    Rows with equal keys land on the same side, and the flag depends only on
    the key values, never on partitioning or row order.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.substring(F.md5(text), 1, 8) < F.lit(split_threshold(fraction))
