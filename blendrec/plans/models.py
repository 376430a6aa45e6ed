"""Queries that train or use the per-criterion models on the keyed 80/20 split."""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendrec import session, tables
from blendrec.operators import als, backtest, catalogue, evaluate, fold_in, recommend, replay
from blendrec.operators.blend import observed_blend, predicted_blend
from blendrec.plans import common
from blendrec.sources import models as stored
from blendrec.spec import CRITERIA, DEFAULT_WEIGHTS, ITEM, OBSERVED_BLEND, PREDICTED_BLEND, RAW_ITEM, RAW_USER, USER, prediction_col

_CACHE: dict = {}
_KEY_LOCKS: dict = {}
_LOCK = threading.Lock()

HELDOUT_TOP_N = 5
CATALOGUE_TOP_K = 10
# Reviewers with a record delivered from this day on get new factors.
REFRESH_SINCE = dt.date(2025, 1, 1)
# Requests from this instant on are replayed with models of what was known before it.
REPLAY_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
GRID = [(0.01, 5), (0.01, 10), (0.1, 5), (0.1, 10)]
# Settings trained at the same time; each already runs its five fits side by side.
GRID_PARALLELISM = 2


def trained(spark: SparkSession, data_dir: str, params: als.ALSParams = als.ALSParams()):
    """(model, training, test, dictionary) for the keyed split, fitted once per
    application, state of the reviews' files and parameters: five fits are the
    dominant cost."""
    key = (spark.sparkContext.applicationId, data_dir, params)
    state = common.reviews_state(spark, data_dir)
    with _LOCK:
        key_lock = _KEY_LOCKS.setdefault(key, threading.Lock())
    # One lock per key: different settings train side by side, the same one once.
    with key_lock:
        if _CACHE.get(key, (None,))[0] != state:
            training, test, dictionary = common.keyed(spark, data_dir)
            model = als.MultiCriteriaALS(DEFAULT_WEIGHTS, params).fit(training)
            _CACHE[key] = (state, model, training, test, dictionary)
        return _CACHE[key][1:]


def fit_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factors of the taste model."""
    model, *_ = trained(spark, data_dir)
    return model.factors().where(F.col("criterion") == "review_taste").select("side", "id", "features")


def fit_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factors of all five criteria's models."""
    model, *_ = trained(spark, data_dir)
    return model.factors()


def predict_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-criterion predictions for held-out rows whose user and beer were trained."""
    model, _, test, _ = trained(spark, data_dir)
    return model.predict(test).select(USER, ITEM, *[prediction_col(c) for c in CRITERIA])


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by all five models with observed and predicted blends."""
    model, _, test, _ = trained(spark, data_dir)
    return model.transform(test)


def heldout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of each criterion's predictions and of the predicted blend."""
    model, _, test, _ = trained(spark, data_dir)
    scored = predicted_blend(observed_blend(model.predict(test)))
    return als.rmse_by_target(scored)


def heldout_top_five_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the five held-out beers with the highest predicted blend."""
    model, _, test, _ = trained(spark, data_dir)
    return recommend.recommend_for_all_users(model.transform(test), HELDOUT_TOP_N)


def serve_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer queued requests with the requester's top N held-out beers."""
    model, _, test, dictionary = trained(spark, data_dir)
    return recommend.serve_requests(tables.requests(spark, data_dir), dictionary, model.transform(test))


def catalogue_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trained user's ten best unrated beers over the whole trained catalogue."""
    model, training, _, _ = trained(spark, data_dir)
    return catalogue.catalogue_top_k(model, training, CATALOGUE_TOP_K)


def refresh_user_factors(spark: SparkSession, data_dir: str, since: dt.date = REFRESH_SINCE) -> DataFrame:
    """Factors of the reviewers who came (back) since a day, against the models trained on what was delivered before.

    The beers' factors stay as trained and are returned, too.
    """
    rows = common.complete_records(spark, data_dir).select(RAW_USER, RAW_ITEM, *CRITERIA, "load_date")
    model = als.MultiCriteriaALS(user=RAW_USER, item=RAW_ITEM).fit(rows.where(F.col("load_date") < F.lit(since)))
    back = rows.where(F.col("load_date") >= F.lit(since)).select(RAW_USER).distinct()
    users = fold_in.fold_in_users(model, rows.join(back, RAW_USER, "left_semi"))
    items = model.factors().where("side = 'item'")
    return items.unionByName(users.select("criterion", F.lit("user").alias("side"), "id", "features"))


def brewery_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five breweries for each reviewer to try, by models of reviewers and breweries instead of beers."""
    rows = common.complete_records(spark, data_dir).where("brewery_id IS NOT NULL").select(RAW_USER, "brewery_id", *CRITERIA)
    model = als.MultiCriteriaALS(user=RAW_USER, item="brewery_id").fit(rows)
    best = catalogue.catalogue_top_k(model, rows, HELDOUT_TOP_N)
    names = tables.breweries(spark, data_dir).select("brewery_id", "brewery_name")
    return best.join(names, "brewery_id", "left").select(RAW_USER, "position", "brewery_id", "brewery_name", PREDICTED_BLEND)


def score_names(model: stored.StoredModel, rows: DataFrame) -> DataFrame:
    """Score rows of reviewer names and beers with an exported model; names are looked up in its own dictionary."""
    known = rows.join(model.dictionary(), RAW_USER)
    scored = predicted_blend(observed_blend(model.predict(known), model.weights), model.weights)
    return scored.select(RAW_USER, ITEM, OBSERVED_BLEND, PREDICTED_BLEND)


def model_factor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trained models as a version of a model folder, then score the held-out rows from the folder alone."""
    model, _, test, dictionary = trained(spark, data_dir)
    folder = session.run_dir(spark, "models")
    stored.write_model(model, dictionary, folder)
    named = test.join(dictionary, USER).select(RAW_USER, ITEM, *CRITERIA)
    return score_names(stored.read_model(spark, folder), named)


def temporal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by year: how well do models of what had arrived by New Year predict that year's reviews?"""
    return backtest.by_year(tables.reviews(spark, data_dir))


def request_replay_job(spark: SparkSession, data_dir: str, since: dt.datetime = REPLAY_SINCE) -> DataFrame:
    """How many of the beers that we would have suggested since a past day did the reviewers go on to review?"""
    session.shared_dir(spark)
    reviews = tables.reviews(spark, data_dir)
    training = backtest.known_before(reviews, since).select(RAW_USER, RAW_ITEM, *CRITERIA).checkpoint()
    model = als.MultiCriteriaALS(user=RAW_USER, item=RAW_ITEM).fit(training)
    asked = tables.requests(spark, data_dir).where(F.col("requested_at") >= F.lit(since))
    return replay.replay_requests(asked, reviews, training, model)


def als_parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out blend RMSE for each (regularisation, iterations) setting, next to the
    RMSE of always predicting the training mean of the observed blend."""
    settings = [als.ALSParams(max_iter=iters, reg_param=reg) for reg, iters in GRID]
    with ThreadPoolExecutor(max_workers=GRID_PARALLELISM) as pool:
        fitted = list(pool.map(lambda p: trained(spark, data_dir, p), settings))
    rows = None
    for (reg, iters), (model, training, test, _) in zip(GRID, fitted):
        scored = model.transform(test)
        # The baseline is one number: the mean observed blend of the training rows.
        mean_train = observed_blend(training).agg(F.avg(OBSERVED_BLEND)).first()[0]
        part = scored.agg(
            F.count("*").alias("n_test"),
            F.sqrt(F.avg(F.pow(F.col(PREDICTED_BLEND) - F.col(OBSERVED_BLEND), 2))).alias("rmse_blend"),
            F.sqrt(F.avg(F.pow(F.lit(mean_train) - F.col(OBSERVED_BLEND), 2))).alias("rmse_mean_baseline"),
        )
        part = part.select(
            F.lit(float(reg)).alias("reg_param"), F.lit(int(iters)).alias("max_iter"), "n_test", "rmse_blend", "rmse_mean_baseline"
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the trained catalogue the users' top-ten lists reach, and how
    concentrated they are on a few beers (share of the top beer, Gini)."""
    model, training, _, _ = trained(spark, data_dir)
    lists = catalogue.catalogue_top_k(model, training, CATALOGUE_TOP_K)
    # Beers and users are counted apart, and the search is by far the longest part.
    return evaluate.coverage(lists.select(USER, ITEM).checkpoint(), training.select(ITEM))


def heldout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG@5 of users' held-out rankings by predicted blend, for the learned
    models and for the beer-mean baseline, over the same users."""
    model, training, test, _ = trained(spark, data_dir)
    baseline, _ = common.item_mean_scored(spark, data_dir)
    rows = None
    for name, scored in (("als", model.transform(test)), ("beer_mean", baseline)):
        per_user = evaluate.ndcg_at_k(scored, HELDOUT_TOP_N)
        part = per_user.agg(
            F.lit(name).alias("scorer"),
            F.count("*").alias("n_users"),
            F.avg(f"ndcg_at_{HELDOUT_TOP_N}").alias("mean_ndcg_at_5"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


def heldout_rmse_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out blend RMSE by reviewer activity band, for the learned models and the
    beer-mean baseline, to show where learning beats popularity."""
    model, training, test, _ = trained(spark, data_dir)
    baseline, _ = common.item_mean_scored(spark, data_dir)
    rows = None
    for name, scored in (("als", model.transform(test)), ("beer_mean", baseline)):
        part = evaluate.rmse_by_activity(scored, training).select(F.lit(name).alias("scorer"), "*")
        rows = part if rows is None else rows.unionByName(part)
    return rows
