"""One rating per reviewer and beer: re-listed beers merged, repeated reviews reduced to the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec.spec import CRITERIA, ITEM, RAW_ITEM, RAW_USER


def merged_beers(beers: DataFrame) -> DataFrame:
    """(beer_id, merged_beer_id) of every re-listed beer: rows with equal brewery, name and style are one beer,
    known by its smallest id."""
    same = ["brewery_id", "beer_name", "beer_style"]
    first = beers.groupBy(*same).agg(F.min("beer_id").alias("merged_beer_id"), F.count("*").alias("_n")).where("_n > 1")
    return beers.join(first, same).where("beer_id <> merged_beer_id").select("beer_id", "merged_beer_id")


def consolidate(reviews: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per reviewer name and merged beer: the ratings of the latest review, its time, and how many there were.

    ``reviews`` has complete ratings and one row per review. Reviews written
    at the same time are ordered by their id. The latest one is found in each
    task before the shuffle, so a busy reviewer or beer sends few rows.
    """
    latest = F.max(F.struct("review_time", "review_id", *CRITERIA))
    return (
        reviews.select("review_id", RAW_USER, F.col(RAW_ITEM).alias(ITEM), *CRITERIA, "review_time")
        .join(merged, ITEM, "left")
        .groupBy(RAW_USER, F.coalesce("merged_beer_id", ITEM).alias(ITEM))
        .agg(latest.alias("_latest"), F.count("*").alias("n_reviews"))
        .select(RAW_USER, ITEM, *[f"_latest.{c}" for c in CRITERIA], F.col("_latest.review_time").alias("last_review_time"), "n_reviews")
    )
