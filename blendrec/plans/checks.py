"""Data-quality and approximate-statistics queries over the raw drops and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendrec import session, tables
from blendrec.operators import approx, prepare, quality
from blendrec.plans import common


def quarantine(spark: SparkSession, reviews: DataFrame, beers: DataFrame, out_dir: str) -> DataFrame:
    """Validate every record in one pass, writing clean and quarantined rows to their own folders.

    Rows are written once, partitioned by ``status``; ``status=clean`` holds
    the records unchanged and ``status=quarantine`` adds the failed checks.
    Each input row lands in exactly one of them. Returns the quarantined rows.
    """
    flagged = quality.flag_reviews(reviews, beers)
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    flagged.select(*reviews.columns, "reasons", status.alias("status")).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.where(F.col("status") == "quarantine").select("review_id", "ingested_at", "reasons")


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered record; clean and quarantined rows go to their own folders, the quarantined ones are returned with their reasons."""
    return quarantine(spark, tables.reviews(spark, data_dir), tables.beers(spark, data_dir), session.run_dir(spark, "validated"))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop day: rows, clean rows and rows failing each validation check."""
    flagged = quality.flag_reviews(tables.reviews(spark, data_dir), tables.beers(spark, data_dir))
    return quality.validation_summary(flagged)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop day: rows, rows that arrived more than three days after writing, and the largest lag."""
    return quality.late_arrivals(tables.reviews(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beers that reviews mention but the catalogue lacks, with counts and time range."""
    return quality.orphan_reviews(tables.reviews(spark, data_dir), tables.beers(spark, data_dir))


def reviewer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer names that differ only in case or surrounding spaces and so count as different users."""
    return quality.reviewer_name_variants(tables.reviews(spark, data_dir))


def duplicate_catalog_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue beers listed under several ids with the same brewery, name and style."""
    return quality.duplicate_catalog_beers(tables.beers(spark, data_dir))


def beer_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue beers whose reviews carry names other than the current catalogue name."""
    return quality.beer_name_drift(tables.reviews(spark, data_dir), tables.beers(spark, data_dir))


def brewery_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries whose names in reviews differ from the catalogue, and how many still differ after trimming and lower-casing."""
    return quality.brewery_name_conflicts(tables.reviews(spark, data_dir), tables.breweries(spark, data_dir))


def cold_catalog_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue beers without any prepared rating, which no rating-based model can score."""
    ratings, _ = common.prepared(spark, data_dir)
    return quality.cold_catalog_beers(tables.beers(spark, data_dir), ratings)


def enrich_reviews_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews with the catalogue's beer and brewery attributes; unlisted beers keep their reviews."""
    return quality.enrich_with_catalog(
        common.latest(spark, data_dir), tables.beers(spark, data_dir), tables.breweries(spark, data_dir)
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which queued requests can be answered from the held-out pairs, and why not."""
    training, test, dictionary = common.keyed(spark, data_dir)
    scored = prepare.seen_in_training(test, training)
    return quality.classify_requests(tables.requests(spark, data_dir), dictionary, scored)


def approx_distinct_reviewers_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per style over current reviews."""
    return approx.distinct_reviewers_per_style(common.current(spark, data_dir))


def approx_rating_quantiles_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the overall rating per style over current reviews."""
    return approx.rating_quantiles_per_style(common.current(spark, data_dir))


def heavy_hitter_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beers holding at least one percent of all delivered records."""
    return approx.heavy_hitters(tables.reviews(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable ten percent sample of current reviews, drawn at the same rate in every style."""
    return approx.stratified_sample(common.current(spark, data_dir))


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, beers and pairs of the prepared ratings."""
    ratings, _ = common.prepared(spark, data_dir)
    return approx.distinct_pairs(ratings)


def approx_monthly_active_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per UTC month of writing."""
    return approx.monthly_active_reviewers(tables.reviews(spark, data_dir))
