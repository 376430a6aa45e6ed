"""Checks on delivered review records and the catalogues they refer to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blendrec.functions import is_given, off_scale
from blendrec.spec import CRITERIA, ITEM, RAW_ITEM, RAW_USER, USER

# Validation checks, in the order their names are reported.
CHECKS = ("missing_name", "missing_rating", "off_scale", "unknown_beer")


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def flag_reviews(reviews: DataFrame, beers: DataFrame, criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """Add one boolean per check and ``reasons``: the names of the failed checks in order.

    The catalogue lookup is a left join against the distinct beer ids; the
    planner broadcasts them when they are small and splits a hot beer's
    partition when they are not.
    """
    known = beers.select(F.col("beer_id").alias("_known_id")).distinct().withColumn("_known", F.lit(True))
    flagged = reviews.join(known, reviews[RAW_ITEM] == known["_known_id"], "left").drop("_known_id")
    checks = {
        "missing_name": F.col(RAW_USER).isNull(),
        "missing_rating": _any([~is_given(c) for c in criteria]),
        "off_scale": _any([off_scale(c) for c in criteria]),
        "unknown_beer": F.col("_known").isNull(),
    }
    flagged = flagged.select(*reviews.columns, *[checks[n].alias(f"_fail_{n}") for n in CHECKS])
    reasons = F.filter(F.array(*[F.when(F.col(f"_fail_{n}"), F.lit(n)) for n in CHECKS]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons)


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Failing rows as (review_id, ingested_at, reasons)."""
    return flagged.where(F.size("reasons") > 0).select("review_id", "ingested_at", "reasons")


def clean_rows(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows failing no check, with the given columns."""
    return flagged.where(F.size("reasons") == 0).select(*columns)


def validation_summary(flagged: DataFrame) -> DataFrame:
    """Per drop day: rows, clean rows and rows failing each check."""
    return flagged.groupBy("load_date").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.size("reasons") == 0, 1)).alias("n_clean"),
        *[F.count(F.when(F.col(f"_fail_{n}"), 1)).alias(f"n_{n}") for n in CHECKS],
    )


def late_arrivals(reviews: DataFrame, hours: int = 72) -> DataFrame:
    """Per drop day: rows, rows that arrived more than ``hours`` after writing, and the largest lag."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("review_time")
    return reviews.groupBy("load_date").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(lag_us > F.lit(hours * 3600 * 1_000_000), 1)).alias("n_late"),
        (F.max(lag_us) / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
    )


def orphan_reviews(reviews: DataFrame, beers: DataFrame) -> DataFrame:
    """Beers that reviews mention but the catalogue lacks."""
    rows = reviews.select(RAW_ITEM, "review_id", "review_time")
    orphans = rows.join(beers.select(F.col("beer_id").alias(RAW_ITEM)), RAW_ITEM, "left_anti")
    return orphans.groupBy(RAW_ITEM).agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("review_id").alias("n_reviews"),
        F.min("review_time").alias("first_review_time"),
        F.max("review_time").alias("last_review_time"),
    )


def normalized_name(c: str | Column) -> Column:
    """Name without surrounding spaces, in Unicode lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def reviewer_name_variants(reviews: DataFrame) -> DataFrame:
    """Normalized names shared by two or more exact names, which count as different users.

    Rows are first counted per exact name, so the lists hold one entry per variant.
    """
    per_name = reviews.where(F.col(RAW_USER).isNotNull()).groupBy(RAW_USER).agg(F.count("*").alias("n"))
    return (
        per_name.groupBy(normalized_name(RAW_USER).alias("normalized_name"))
        .agg(
            F.count("*").alias("n_variants"),
            F.sort_array(F.collect_list(RAW_USER)).alias("variants"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_variants") >= 2)
    )


def duplicate_catalog_beers(beers: DataFrame) -> DataFrame:
    """(brewery, name, style) listed under two or more beer ids."""
    keys = ["brewery_id", "beer_name", "beer_style"]
    return (
        beers.groupBy(*keys)
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("beer_id")).alias("beer_ids"))
        .where(F.col("n") >= 2)
    )


def beer_name_drift(reviews: DataFrame, beers: DataFrame) -> DataFrame:
    """Catalogue beers whose reviews carry other names than the current catalogue name."""
    per_name = reviews.groupBy(RAW_ITEM, "beer_name").agg(F.count("*").alias("n"))
    catalog = beers.select(F.col("beer_id"), F.col("beer_name").alias("catalog_name"))
    joined = per_name.join(catalog, per_name[RAW_ITEM] == catalog["beer_id"]).where(
        F.col("beer_name") != F.col("catalog_name")
    )
    return joined.groupBy("beer_id", "catalog_name").agg(
        F.sort_array(F.collect_list("beer_name")).alias("other_names"),
        F.sum("n").alias("n_rows_other"),
    )


def brewery_name_conflicts(reviews: DataFrame, breweries: DataFrame) -> DataFrame:
    """Breweries whose name in review records differs from the catalogue, and how many
    of those rows still differ after trimming and lower-casing."""
    per_name = (
        reviews.where(F.col("brewery_name").isNotNull())
        .groupBy("brewery_id", "brewery_name")
        .agg(F.count("*").alias("n"))
    )
    catalog = breweries.select("brewery_id", F.col("brewery_name").alias("catalog_name"))
    differing = per_name.join(catalog, "brewery_id").where(F.col("brewery_name") != F.col("catalog_name"))
    real = normalized_name("brewery_name") != normalized_name("catalog_name")
    return differing.groupBy("brewery_id").agg(
        F.sum("n").alias("n_rows_differing"),
        F.coalesce(F.sum(F.when(real, F.col("n"))), F.lit(0)).cast("long").alias("n_rows_real_conflict"),
        F.sort_array(F.collect_list("brewery_name")).alias("variants"),
    )


def cold_catalog_beers(beers: DataFrame, prepared: DataFrame) -> DataFrame:
    """Catalogue beers without any prepared rating."""
    rated = prepared.select(F.col(ITEM).alias("beer_id")).distinct()
    return beers.join(rated, "beer_id", "left_anti").select("beer_id", "brewery_id", "beer_style", "added_at")


def enrich_with_catalog(latest: DataFrame, beers: DataFrame, breweries: DataFrame) -> DataFrame:
    """Current reviews with the catalogue's beer and brewery attributes; unlisted beers keep nulls."""
    catalog = beers.select(
        F.col("beer_id").alias(RAW_ITEM),
        F.col("beer_name").alias("catalog_beer_name"),
        F.col("beer_style").alias("catalog_style"),
        F.col("beer_abv").alias("catalog_abv"),
        "brewery_id",
    )
    places = breweries.select("brewery_id", "brewery_name", "country")
    return (
        latest.select("review_id", RAW_ITEM, F.col("beer_name").alias("review_beer_name"))
        .join(catalog, RAW_ITEM, "left")
        .join(places, "brewery_id", "left")
        .select(
            "review_id",
            RAW_ITEM,
            "review_beer_name",
            "catalog_beer_name",
            "catalog_style",
            "catalog_abv",
            "brewery_id",
            "brewery_name",
            "country",
        )
    )


def classify_requests(requests: DataFrame, dictionary: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    """Status of each queued request: null_name, bad_num_items, unknown_name,
    no_scored_pairs or ok; with the user id and the number of distinct scored beers."""
    candidates = scored_pairs.select(USER, ITEM).distinct().groupBy(USER).agg(F.count("*").alias("n_candidates"))
    joined = requests.join(dictionary.select(RAW_USER, USER), RAW_USER, "left").join(candidates, USER, "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("long")
    status = (
        F.when(F.col(RAW_USER).isNull(), F.lit("null_name"))
        .when(F.col("num_items").isNull() | (F.col("num_items") < 1), F.lit("bad_num_items"))
        .when(F.col(USER).isNull(), F.lit("unknown_name"))
        .when(n == 0, F.lit("no_scored_pairs"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("request_id", status.alias("status"), F.col(USER).cast("int"), n.alias("n_candidates"))
