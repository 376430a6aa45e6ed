"""Queries that write datasets and tables and read them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendrec import session, tables
from blendrec.functions import all_given
from blendrec.operators import blend
from blendrec.plans import common
from blendrec.sources import catalog, files, schemas
from blendrec.spec import CRITERIA

TABLE_COLUMNS = (
    "review_id",
    "review_profilename",
    "beer_beerid",
    *("review_taste", "review_appearance", "review_palate", "review_aroma", "review_overall"),
    "review_time",
    "ingested_at",
    "load_date",
)


def ratings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings written as CSV and read back with the fixed schema by header name."""
    ratings, _ = common.prepared(spark, data_dir)
    path = session.run_dir(spark, "ratings-csv")
    files.write_csv(ratings, path)
    return files.read_csv(spark, path, schemas.PREPARED)


def predictions_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction report (beer-mean scores) written as CSV and read back unchanged."""
    scored, _ = common.item_mean_scored(spark, data_dir)
    path = session.run_dir(spark, "report-csv")
    files.write_csv(blend.prediction_report(scored), path)
    return files.read_csv(spark, path, schemas.REPORT)


def publish_prepared_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings published as CSV to a folder and read back after a count check."""
    ratings, _ = common.prepared(spark, data_dir)
    return files.publish(ratings, session.run_dir(spark, "published"), schemas.PREPARED, fmt="csv")


def complete_reviews(reviews: DataFrame) -> DataFrame:
    """Review records with a beer, a reviewer and five present ratings, in table column order."""
    return reviews.where(all_given(CRITERIA, other=("beer_beerid", "review_profilename"))).select(*TABLE_COLUMNS)


def _table_name(spark: SparkSession) -> tuple[str, str]:
    name = f"reviews_by_day_{uuid.uuid4().hex[:12]}"
    return name, f"{session.shared_dir(spark)}/blendrec/tables/{name}"


def partitioned_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete review records stored in a catalog table partitioned by drop day."""
    name, path = _table_name(spark)
    return catalog.create_partitioned_table(complete_reviews(tables.reviews(spark, data_dir)), name, ["load_date"], path)


def load_by_day(drops: DataFrame, name: str) -> None:
    """Load each drop day on its own, in ascending order, replacing only that day's partition."""
    for (day,) in sorted(drops.select("load_date").distinct().collect()):  # calendar days
        catalog.overwrite_partitions(drops.where(F.col("load_date") == F.lit(day)), name)


def daily_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load drops into the day-partitioned table, replacing only each load's days, then
    reload the latest day and the earliest day; the table must equal one full load.

    The backfill is one dynamic-overwrite load of every day, which replaces
    exactly the partitions present, as ``load_by_day`` would, without one
    job per day.
    """
    complete = complete_reviews(tables.reviews(spark, data_dir))
    name, path = _table_name(spark)
    catalog.create_empty_partitioned_table(spark, name, complete.schema, ["load_date"], path)
    catalog.overwrite_partitions(complete, name)
    first_day, last_day = complete.agg(F.min("load_date"), F.max("load_date")).first()
    for day in (last_day, first_day):
        if day is not None:
            load_by_day(complete.where(F.col("load_date") == F.lit(day)), name)
    return spark.table(name)
