"""Weighted blends of observed and predicted ratings, and merging per-criterion predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec.functions import weighted_sum
from blendrec.spec import (
    CRITERIA,
    DEFAULT_WEIGHTS,
    ITEM,
    OBSERVED_BLEND,
    PREDICTED_BLEND,
    USER,
    prediction_col,
    validate_weights,
)


def observed_blend(df: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``init_combined_rating``: the weighted sum of the observed ratings."""
    return df.withColumn(OBSERVED_BLEND, weighted_sum(validate_weights(weights)))


def predicted_blend(df: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``predict_combined_rating``: the weighted sum of ``prediction_<criterion>``, unclipped."""
    return df.withColumn(PREDICTED_BLEND, weighted_sum(validate_weights(weights), prediction_col))


def scored_columns(criteria: Sequence[str] = CRITERIA, user: str = USER, item: str = ITEM) -> list[str]:
    """Column order of scored pairs: keys, first prediction, observed blend,
    the other predictions, predicted blend."""
    preds = [prediction_col(c) for c in criteria]
    return [user, item, preds[0], OBSERVED_BLEND, *preds[1:], PREDICTED_BLEND]


def merge_predictions(frames: Sequence[DataFrame], keys: Sequence[str] = (USER, ITEM)) -> DataFrame:
    """Inner-join per-criterion prediction sets on the keys, one row per row of the first set.

    Predictions of a pair agree across its repeats, so every set after the
    first is reduced to one row per key before joining. A pair repeated k
    times therefore stays k rows instead of becoming k to the power of the
    number of sets, and a pair missing from any set drops out.
    """
    if not frames:
        raise ValueError("no prediction sets to merge")
    keys = list(keys)
    return reduce(lambda left, right: left.join(right.dropDuplicates(keys), keys, "inner"), frames[1:], frames[0])


def prediction_report(scored: DataFrame) -> DataFrame:
    """User, item, predicted blend, observed blend."""
    return scored.select(USER, ITEM, PREDICTED_BLEND, OBSERVED_BLEND)


def item_mean_scores(
    training: DataFrame,
    test: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    criteria: Sequence[str] = CRITERIA,
) -> DataFrame:
    """Score test rows with each beer's mean training rating per criterion.

    A popularity baseline and an exactly reproducible stand-in for the learned
    models: a test row is scored when its user and beer both occur in
    training, repeats stay repeated, and both blends are added.
    """
    means = training.groupBy(ITEM).agg(*[F.avg(c).alias(prediction_col(c)) for c in criteria])
    users = training.select(USER).distinct()
    scored = test.join(users, USER, "left_semi").join(means, ITEM)
    scored = predicted_blend(observed_blend(scored, weights), weights)
    return scored.select(*scored_columns(criteria))


def preset_weights(profiles: DataFrame, name: str) -> dict[str, float]:
    """Weights of one named preset, validated before any rating is read.

    The preset table is a small fixed list of (profile, criterion, weight);
    only the rows of one preset are brought to the driver.
    """
    rows = profiles.where(F.col("profile_name") == name).select("criterion", "weight").collect()
    if not rows:
        raise ValueError(f"unknown or empty weight preset {name!r}")
    weights: dict[str, float] = {}
    for criterion in CRITERIA:
        for r in rows:
            if r["criterion"] == criterion:
                weights[criterion] = r["weight"]
    for r in rows:
        if r["criterion"] not in weights:
            weights[r["criterion"]] = r["weight"]
    return validate_weights(weights, known=CRITERIA)


def validate_profiles(profiles: DataFrame, criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """One row per preset: criteria count, weight sum, validity and the first failing check."""
    w = F.col("weight")
    grouped = profiles.groupBy("profile_name").agg(
        F.count("*").alias("n_criteria"),
        F.count(w).alias("_n_weights"),
        F.sum(w).alias("_sum"),
        F.max((w.isNotNull() & (F.isnan(w) | (F.abs(w) == F.lit(float("inf"))))).cast("int")).alias("_non_finite"),
        F.max((~F.col("criterion").isin(*criteria)).cast("int")).alias("_unknown"),
    )
    reason = (
        F.when(F.col("_n_weights") < F.col("n_criteria"), F.lit("null_weight"))
        .when(F.col("_non_finite") == 1, F.lit("non_finite_weight"))
        .when(F.col("_unknown") == 1, F.lit("unknown_criterion"))
    )
    return grouped.select(
        "profile_name",
        "n_criteria",
        F.when(F.col("_n_weights") == F.col("n_criteria"), F.col("_sum")).cast("double").alias("weight_sum"),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )
