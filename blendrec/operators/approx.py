"""Bounded-error statistics: distinct counts, quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec.functions import utc_month
from blendrec.spec import ITEM, RAW_ITEM, RAW_USER, USER

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so five
# standard deviations stay inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error 1/10000.
QUANTILE_ACCURACY = 10_000


def distinct_reviewers_per_style(current: DataFrame) -> DataFrame:
    """Per style: HyperLogLog++ estimate of distinct exact reviewer names."""
    return current.groupBy("beer_style").agg(
        F.approx_count_distinct(RAW_USER, DISTINCT_RSD).alias("est_reviewers")
    )


def monthly_active_reviewers(reviews: DataFrame) -> DataFrame:
    """Per UTC month of writing: estimate of distinct reviewer names over every delivered row."""
    return (
        reviews.where(F.col(RAW_USER).isNotNull())
        .groupBy(utc_month("review_time").alias("month"))
        .agg(F.approx_count_distinct(RAW_USER, DISTINCT_RSD).alias("est_reviewers"))
    )


def rating_quantiles_per_style(current: DataFrame, column: str = "review_overall") -> DataFrame:
    """Per style: exact review count and approximate quartiles of a rating, each a value that occurs."""
    q = F.percentile_approx(column, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return current.groupBy("beer_style").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "beer_style", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def distinct_pairs(prepared: DataFrame) -> DataFrame:
    """Exact row count and estimates of distinct users, beers and (user, beer) pairs."""
    return prepared.agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct(USER, DISTINCT_RSD).alias("est_users"),
        F.approx_count_distinct(ITEM, DISTINCT_RSD).alias("est_beers"),
        F.approx_count_distinct(F.struct(USER, ITEM), DISTINCT_RSD).alias("est_pairs"),
    )


def heavy_hitters(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Beers holding at least ``share`` of all rows, with their counts.

    Counting every beer with a partially aggregated group-by is exact and cheap
    (one small row per beer leaves each task), so the reported counts carry
    no sketch error. The per-beer counts are checkpointed, and the total is
    summed from them, so the raw rows are read once.
    """
    counts = reviews.groupBy(RAW_ITEM).agg(F.count("*").alias("est_rows")).checkpoint(eager=True)
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") >= F.lit(share * total)).select(
        RAW_ITEM, "est_rows", F.lit(total).cast("long").alias("n_total")
    )


def stratified_sample(current: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each review drawn independently with probability ``fraction``.

    The draw is a seeded hash of the review id, so it is repeatable whatever
    the partitioning, and every style is sampled at the same rate.
    """
    bits = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(bits)).cast("double") / F.lit(float(bits))
    return current.where(u < F.lit(fraction)).select("review_id", "beer_style", RAW_ITEM, RAW_USER)
