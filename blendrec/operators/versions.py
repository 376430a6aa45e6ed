"""Review versions: exact re-deliveries, edits and the current version of each review.

A review record is identified by ``review_id``; a version of it by
``(review_id, ingested_at)``. Rows equal in that pair are byte-for-byte copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendrec.functions import all_given
from blendrec.spec import CRITERIA

REVIEW_KEY = "review_id"
VERSION_KEY = ("review_id", "ingested_at")


def dedupe_exact(reviews: DataFrame) -> DataFrame:
    """One row per delivered version; copies of a version are dropped.

    Copies agree in every column, so grouping on the version key is enough and
    far cheaper to hash than all columns. Copies in the same input split are
    removed before the shuffle by partial aggregation.
    """
    return reviews.dropDuplicates(list(VERSION_KEY))


def latest_versions(reviews: DataFrame) -> DataFrame:
    """Upsert semantics over a batch: one row per review, the latest delivery wins.

    The result is the same whatever order the rows come in and however often a
    delivery is repeated, since the greatest ``ingested_at`` decides and copies
    are identical. Written as ``row_number() = 1`` per review so the optimizer
    prunes the columns a caller does not use (the review text is the widest)
    and keeps one row per review in each task before the shuffle.
    """
    latest_first = Window.partitionBy(REVIEW_KEY).orderBy(F.col("ingested_at").desc())
    return (
        reviews.withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def current_reviews(reviews: DataFrame, criteria: tuple[str, ...] = CRITERIA) -> DataFrame:
    """Latest versions whose ratings are all present (not null, not NaN)."""
    return latest_versions(reviews).where(all_given(criteria))


def edit_history(reviews: DataFrame, criteria: tuple[str, ...] = CRITERIA) -> DataFrame:
    """Per review delivered in two or more versions: count, first and last arrival,
    first and last overall rating and how many criteria changed between them.

    Null against a value counts as a change; null against null and NaN against
    NaN do not.
    """
    ratings = F.struct(*criteria)
    versions = reviews.select(REVIEW_KEY, "ingested_at", *criteria).dropDuplicates(list(VERSION_KEY))
    grouped = (
        versions.groupBy(REVIEW_KEY)
        .agg(
            F.count("*").alias("n_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.min_by(ratings, F.col("ingested_at")).alias("_first"),
            F.max_by(ratings, F.col("ingested_at")).alias("_last"),
        )
        .where(F.col("n_versions") >= 2)
    )
    changed = sum(
        (~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))).cast("int") for c in criteria
    )
    return grouped.select(
        REVIEW_KEY,
        "n_versions",
        "first_ingested_at",
        "last_ingested_at",
        F.col("_first.review_overall").alias("overall_first"),
        F.col("_last.review_overall").alias("overall_last"),
        changed.cast("int").alias("n_changed_criteria"),
    )
