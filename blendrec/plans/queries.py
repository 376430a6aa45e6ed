"""Batch queries over the review tables: summaries, preparation, splits, blends and rankings.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendrec import session, tables
from blendrec.operators import blend, features, prepare, regression, similarity, stats, versions
from blendrec.plans import common
from blendrec.sources import schemas
from blendrec.spec import CRITERIA, ITEM, OBSERVED_BLEND, PREDICTED_BLEND, USER

# Parameters of the example queries.
EXAMPLE_USER = "northern_hops"
RANKED_USER = "StoutWalker"
TOP_N = 5
PREVIEW_ROWS = 20
BLEND_PRESET = "taste_led"


# Review versions -----------------------------------------------------------

def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per review: the latest delivered version."""
    return common.latest(spark, data_dir)


def dedupe_exact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version once; byte-for-byte re-deliveries removed."""
    return versions.dedupe_exact(tables.reviews(spark, data_dir))


def review_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews delivered in several versions and how their ratings moved."""
    return versions.edit_history(tables.reviews(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each review's beer and reviewer when it was written, next to the blend to learn."""
    return features.known_when_written(tables.reviews(spark, data_dir))


# Summaries -----------------------------------------------------------------

def beer_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per beer: reviews, distinct reviewers, mean of each criterion and mean blend over current reviews."""
    return stats.beer_rating_summary(common.current(spark, data_dir))


def style_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per style: reviews, beers, mean overall rating, mean blend and mean strength."""
    return stats.style_rating_summary(common.current(spark, data_dir))


def brewery_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries with at least fifty current reviews ranked by mean blend."""
    return stats.brewery_leaderboard(common.current(spark, data_dir), tables.breweries(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact reviewer name: reviews, beers, first and last review time and mean overall rating."""
    return stats.reviewer_activity(common.latest(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of writing: current reviews, distinct reviewers and mean overall rating."""
    return stats.monthly_review_trend(common.current(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value of each criterion occurs among current versions."""
    return stats.rating_distribution(common.latest(spark, data_dir))


def criteria_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of criteria over current reviews."""
    return stats.criteria_correlation(common.current(spark, data_dir))


def criteria_weights_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly taste, appearance, palate and aroma drive the overall rating in each beer style."""
    drivers = [c for c in CRITERIA if c != "review_overall"]
    names = [c.replace("review_", "weight_") for c in drivers]
    return regression.fit_by_group(common.current(spark, data_dir), "beer_style", "review_overall", drivers, names, "n_reviews")


def similar_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every beer, the ten beers that the same reviewers like and dislike most alike."""
    ratings, _ = common.prepared(spark, data_dir)
    return similarity.similar_items(blend.observed_blend(ratings), USER, ITEM, OBSERVED_BLEND)


def top_beers_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each style, the ten best beers by mean blend among beers with at least ten reviews."""
    return stats.top_beers_per_style(common.current(spark, data_dir))


def validate_weight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every blend preset: weights present and finite, criteria known."""
    return blend.validate_profiles(tables.weight_profiles(spark, data_dir))


def profile_beer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ten beers under every valid blend preset.

    The preset table is small and fixed, so the valid presets' weights are
    read on the driver and each becomes one blend expression.
    """
    profiles = tables.weight_profiles(spark, data_dir)
    valid = [r["profile_name"] for r in blend.validate_profiles(profiles).where("is_valid").select("profile_name").collect()]
    presets = {name: blend.preset_weights(profiles, name) for name in valid}
    return stats.profile_beer_rankings(common.current(spark, data_dir), presets)


# Preparation ---------------------------------------------------------------

def select_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item key, five criteria and reviewer name of every record, renamed for training."""
    return prepare.select_ratings(tables.reviews(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected rows with a beer, a reviewer and five present ratings."""
    return prepare.drop_incomplete(prepare.select_ratings(tables.reviews(spark, data_dir)))


def prepared_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings with dense integer user ids."""
    ratings, _ = common.prepared(spark, data_dir)
    return ratings


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings flagged for training by a keyed hash; repeats of a pair stay together."""
    ratings, _ = common.prepared(spark, data_dir)
    return prepare.keyed_split(ratings)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings flagged for training by a seeded random draw per row."""
    ratings, _ = common.prepared(spark, data_dir)
    return prepare.random_split(ratings)


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct users left after preparation."""
    ratings, _ = common.prepared(spark, data_dir)
    return prepare.count_users(ratings)


def interaction_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and density of the user by beer rating matrix."""
    ratings, _ = common.prepared(spark, data_dir)
    return stats.interaction_matrix_stats(ratings)


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with two or more prepared rows, which a plain key join would multiply."""
    ratings, _ = common.prepared(spark, data_dir)
    return (
        ratings.groupBy(USER, ITEM)
        .agg(F.count("*").alias("n_rows"), F.countDistinct(*CRITERIA).alias("n_variants"))
        .where(F.col("n_rows") >= 2)
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows by whether their user and beer were seen in training."""
    training, test, _ = common.keyed(spark, data_dir)
    users = training.select(USER).distinct().withColumn("_u", F.lit(True))
    items = training.select(ITEM).distinct().withColumn("_i", F.lit(True))
    flagged = test.select(USER, ITEM).join(users, USER, "left").join(items, ITEM, "left")
    u_unseen = F.col("_u").isNull()
    i_unseen = F.col("_i").isNull()
    return flagged.agg(
        F.count("*").alias("n_test"),
        F.count(F.when(u_unseen, 1)).alias("n_user_unseen"),
        F.count(F.when(i_unseen, 1)).alias("n_beer_unseen"),
        F.count(F.when(u_unseen & i_unseen, 1)).alias("n_both_unseen"),
        F.count(F.when(~u_unseen & ~i_unseen, 1)).alias("n_scored"),
    )


# Blends and rankings over the beer-mean scores ------------------------------

def observed_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings with the weighted blend of their observed ratings."""
    ratings, _ = common.prepared(spark, data_dir)
    return blend.observed_blend(ratings)


def item_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by each beer's mean training ratings: an exact popularity baseline."""
    scored, _ = common.item_mean_scored(spark, data_dir)
    return scored


def predicted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted blend under a named preset, checked before any rating is read."""
    weights = blend.preset_weights(tables.weight_profiles(spark, data_dir), BLEND_PRESET)
    scored, _ = common.item_mean_scored(spark, data_dir)
    return blend.predicted_blend(scored.drop(PREDICTED_BLEND), weights).select(USER, ITEM, PREDICTED_BLEND)


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, beer, predicted and observed blend of the beer-mean scores."""
    scored, _ = common.item_mean_scored(spark, data_dir)
    return blend.prediction_report(scored)


def filter_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of one reviewer, named by exact text."""
    scored, dictionary = common.item_mean_scored(spark, data_dir)
    return scored.join(common.user_named(dictionary, EXAMPLE_USER), USER, "left_semi")
