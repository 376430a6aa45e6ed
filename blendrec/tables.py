"""Access to the review site's tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("beer_reviews", "beers", "breweries", "recommendation_requests", "weight_profiles")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered review records."""
    return read_table(spark, data_dir, "beer_reviews")


def beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beer catalogue."""
    return read_table(spark, data_dir, "beers")


def breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brewery catalogue."""
    return read_table(spark, data_dir, "breweries")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued recommendation requests."""
    return read_table(spark, data_dir, "recommendation_requests")


def weight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend weight presets, one row per (preset, criterion)."""
    return read_table(spark, data_dir, "weight_profiles")
