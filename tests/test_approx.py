"""Approximate statistics stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from blendrec.functions import utc_month
from blendrec.operators import prepare
from blendrec.plans import checks, common
from blendrec.spec import RAW_USER


def test_distinct_reviewers_per_style(spark, sf01):
    current = common.current(spark, sf01)
    exact = {r[0]: r[1] for r in current.groupBy("beer_style").agg(F.countDistinct(RAW_USER)).collect()}
    est = {r[0]: r[1] for r in checks.approx_distinct_reviewers_per_style(spark, sf01).collect()}
    assert set(est) == set(exact)
    for style, n in exact.items():
        assert abs(est[style] - n) <= 0.05 * n + 2


def test_monthly_active_reviewers(spark, sf01):
    from blendrec import tables

    rows = tables.reviews(spark, sf01).where(F.col(RAW_USER).isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy(utc_month("review_time")).agg(F.countDistinct(RAW_USER)).collect()}
    est = {r[0]: r[1] for r in checks.approx_monthly_active_reviewers(spark, sf01).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n + 2


def test_rating_quantiles(spark, sf01):
    current = common.current(spark, sf01)
    values = {}
    for r in current.select("beer_style", "review_overall").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in checks.approx_rating_quantiles_per_style(spark, sf01).collect():
        vs = values[r["beer_style"]]
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_heavy_hitters(spark, sf01):
    from blendrec import tables

    reviews = tables.reviews(spark, sf01)
    total = reviews.count()
    exact = {r[0]: r[1] for r in reviews.groupBy("beer_beerid").count().collect()}
    got = {r["beer_beerid"]: r for r in checks.heavy_hitter_beers(spark, sf01).collect()}
    for beer, n in exact.items():
        if n >= 0.01 * total:
            assert beer in got
        if n < 0.009 * total:
            assert beer not in got
    for beer, r in got.items():
        assert abs(r["est_rows"] - exact[beer]) <= 0.001 * total
        assert r["n_total"] == total


def test_stratified_sample(spark, sf01):
    current = common.current(spark, sf01)
    sample = checks.stratified_review_sample(spark, sf01)
    assert sample.count() == sample.select("review_id").distinct().count()
    sizes = {r[0]: r[1] for r in sample.groupBy("beer_style").count().collect()}
    for style, n in current.groupBy("beer_style").count().collect():
        k = sizes.get(style, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    again = checks.stratified_review_sample(spark, sf01)
    assert sorted(r[0] for r in again.select("review_id").collect()) == sorted(r[0] for r in sample.select("review_id").collect())
    joined = sample.join(current.select("review_id", "beer_style", "beer_beerid", RAW_USER), ["review_id", "beer_style", "beer_beerid"])
    assert joined.count() == sample.count()


def test_distinct_pairs(spark, sf01):
    exact = checks.approx_distinct_pairs(spark, sf01).first()
    ratings, _ = common.prepared(spark, sf01)
    n_users = ratings.select("user_id").distinct().count()
    n_beers = ratings.select("beer_id").distinct().count()
    n_pairs = ratings.select("user_id", "beer_id").distinct().count()
    assert exact["n_rows"] == ratings.count()
    assert abs(exact["est_users"] - n_users) <= 0.05 * n_users
    assert abs(exact["est_beers"] - n_beers) <= 0.05 * n_beers
    assert abs(exact["est_pairs"] - n_pairs) <= 0.05 * n_pairs


def test_random_split(spark, sf01):
    from blendrec.plans import queries as q

    split = q.random_split(spark, sf01)
    n = split.count()
    train = split.where("is_training")
    share = train.count() / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)
    for c in ("review_taste", "review_overall"):
        all_mean, all_sd = split.agg(F.avg(c), F.stddev(c)).first()
        tr_mean, tr_n = train.agg(F.avg(c), F.count("*")).first()
        assert abs(tr_mean - all_mean) <= 4 * all_sd / math.sqrt(tr_n)


def test_random_split_parts_share_one_draw(spark):
    ratings = spark.range(1000).repartition(7)
    split = prepare.random_split(ratings)
    assert "rand(" not in split._jdf.queryExecution().toString()
    training, test = prepare.train_test(split)
    assert sorted(r[0] for r in training.unionByName(test).collect()) == list(range(1000))
