"""Training laws of the per-criterion models and checks of scoring and ranking."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blendrec.operators import als, prepare
from blendrec.plans import common, models, queries as q


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.trained(spark, sf001)


def test_normal_equation_holds_for_users(trained):
    model, training, _, _ = trained
    for criterion in ("review_taste", "review_overall"):
        users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.user_factors(criterion).collect()}
        items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.item_factors(criterion).collect()}
        rows = training.select("user_id", "beer_id", criterion).collect()
        by_user = {}
        for r in rows:
            by_user.setdefault(r["user_id"], []).append((r["beer_id"], r[criterion]))
        lam = 0.01
        for user, obs in by_user.items():
            V = np.stack([items[b] for b, _ in obs])
            r = np.array([x for _, x in obs])
            lhs = (V.T @ V + lam * len(obs) * np.eye(V.shape[1])) @ users[user]
            rhs = V.T @ r
            assert np.linalg.norm(lhs - rhs) <= 1e-4 * np.linalg.norm(rhs) + 1e-6


def test_every_trained_id_has_finite_factors(trained):
    model, training, _, _ = trained
    f = model.factors()
    n_users = training.select("user_id").distinct().count()
    n_items = training.select("beer_id").distinct().count()
    counts = {(r["criterion"], r["side"]): r["count"] for r in f.groupBy("criterion", "side").count().collect()}
    for c in model.criteria:
        assert counts[(c, "user")] == n_users
        assert counts[(c, "item")] == n_items
    assert all(len(r["features"]) == 10 and all(math.isfinite(x) for x in r["features"]) for r in f.collect())


def test_predictions_are_dot_products(trained):
    model, _, test, _ = trained
    users = {r["id"]: np.array(r["features"]) for r in model.user_factors("review_aroma").collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.item_factors("review_aroma").collect()}
    for r in model.predict(test).collect():
        want = float(users[r["user_id"]] @ items[r["beer_id"]])
        assert r["prediction_review_aroma"] == pytest.approx(want, rel=1e-5, abs=1e-5)


def test_scored_rows_are_the_surviving_test_rows(spark, sf001, trained):
    model, training, test, _ = trained
    got = sorted((r[0], r[1], round(r[2], 9)) for r in model.transform(test).select("user_id", "beer_id", "init_combined_rating").collect())
    base = q.item_mean_scores(spark, sf001).select("user_id", "beer_id", "init_combined_rating")
    want = sorted((r[0], r[1], round(r[2], 9)) for r in base.collect())
    assert got == want
    assert model.transform(test).columns == [
        "user_id", "beer_id", "prediction_review_taste", "init_combined_rating", "prediction_review_appearance",
        "prediction_review_palate", "prediction_review_aroma", "prediction_review_overall", "predict_combined_rating",
    ]


def test_cold_start_rows_are_dropped(spark, trained):
    model, training, test, _ = trained
    withheld = training.where((F.col("user_id") % 10 != 0) & (F.col("beer_id") % 10 != 0))
    kept = prepare.seen_in_training(test, withheld)
    assert kept.where((F.col("user_id") % 10 == 0) | (F.col("beer_id") % 10 == 0)).count() == 0
    assert kept.count() <= test.count()
    unknown = spark.createDataFrame([(1, 4.0, 4.0, 4.0, 4.0, 4.0, 999999)], test.schema)
    assert model.predict(unknown.select(*test.columns)).count() == 0


def test_heldout_rmse_is_finite(spark, sf001):
    rows = models.heldout_rmse(spark, sf001).collect()
    assert sorted(r["target"] for r in rows) == sorted(["review_taste", "review_appearance", "review_palate", "review_aroma", "review_overall", "blend"])
    assert len({r["n_rows"] for r in rows}) == 1
    assert all(math.isfinite(r["rmse"]) and r["rmse"] >= 0 for r in rows)


def test_top_five_lists_follow_the_scores(spark, sf001, trained):
    model, _, test, _ = trained
    scored = model.transform(test)
    distinct = {r["user_id"]: r["n"] for r in scored.groupBy("user_id").agg(F.countDistinct("beer_id").alias("n")).collect()}
    rows = models.heldout_top_five_per_user(spark, sf001).collect()
    assert {r["user_id"] for r in rows} == set(distinct)
    for r in rows:
        assert len(r["items"]) == min(5, distinct[r["user_id"]]) == len(set(r["items"]))
        assert list(r["ratings"]) == sorted(r["ratings"], reverse=True)


def test_serving_answers_each_request_with_its_prefix(spark, sf001):
    rows = models.serve_recommendation_requests(spark, sf001).collect()
    per_request = {}
    for r in rows:
        per_request.setdefault(r["request_id"], []).append(r["position"])
    for positions in per_request.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))


def test_block_count_grows_with_rows():
    assert als._num_blocks(10, 8) == 1
    assert als._num_blocks(100_000, 8) == 5
    assert als._num_blocks(10**7, 8) == 16
    # Beyond that, a block's size is bounded, not the number of blocks.
    assert als._num_blocks(10**12, 8) == 10**12 // als.MOST_PER_BLOCK
    # Fits that run side by side share the blocks, so that factors are copied to fewer of them.
    assert als._num_blocks(10**7, 8, fits=5) == 4


def test_shuffle_files_are_freed_while_training():
    """Spark drops an iteration's shuffle files at the next checkpoint; there must be one before the last iteration."""
    assert als._als("review_taste", als.ALSParams(), 1).getCheckpointInterval() < als.ALSParams().max_iter


def test_ndcg_matches_a_direct_computation(spark, sf001):
    from blendrec.operators import evaluate

    scored = q.item_mean_scores(spark, sf001)
    got = {r["user_id"]: r["ndcg_at_5"] for r in evaluate.ndcg_at_k(scored, 5).collect()}
    pairs = {}
    for r in scored.collect():
        pairs.setdefault(r["user_id"], {}).setdefault(r["beer_id"], (r["predict_combined_rating"], []))[1].append(r["init_combined_rating"])
    for user, beers in pairs.items():
        if len(beers) < 2:
            assert user not in got
            continue
        items = [(b, p, sum(g) / len(g)) for b, (p, g) in beers.items()]
        by_pred = sorted(items, key=lambda x: (-x[1], x[0]))[:5]
        ideal = sorted(items, key=lambda x: (-x[2], x[0]))[:5]
        dcg = sum(g / math.log2(i + 2) for i, (_, _, g) in enumerate(by_pred))
        idcg = sum(g / math.log2(i + 2) for i, (_, _, g) in enumerate(ideal))
        assert got[user] == pytest.approx(dcg / idcg, rel=1e-9)


def test_coverage_searches_the_catalogue_once(spark, sf001, monkeypatch):
    plans, coverage = [], models.evaluate.coverage

    def seen(lists, beers):
        plans.append(lists._jdf.queryExecution().toString())
        return coverage(lists, beers)

    monkeypatch.setattr(models.evaluate, "coverage", seen)
    assert models.recommendation_coverage(spark, sf001).count() == 1
    assert "MapInArrow" not in plans[0]


def test_coverage_matches_a_direct_computation(spark):
    from blendrec.operators import evaluate

    lists = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (3, 10), (3, 30)], "user_id int, beer_id long")
    catalogue_beers = spark.createDataFrame([(10,), (20,), (30,), (40,)], "beer_id long")
    r = evaluate.coverage(lists, catalogue_beers).first()
    counts = sorted([3, 1, 1, 0])
    n, total = len(counts), sum(counts)
    gini = 2 * sum((i + 1) * c for i, c in enumerate(counts)) / (n * total) - (n + 1) / n
    assert (r["n_users"], r["n_beers"], r["n_recommended_beers"], r["n_slots"]) == (3, 4, 3, 5)
    assert r["coverage"] == pytest.approx(0.75)
    assert r["top_beer_share"] == pytest.approx(0.6)
    assert r["gini"] == pytest.approx(gini)


def test_rmse_by_activity_matches_a_direct_computation(spark, sf001):
    from blendrec.operators import evaluate

    training, _, _ = common.keyed(spark, sf001)
    scored = q.item_mean_scores(spark, sf001)
    got = {r["activity"]: r for r in evaluate.rmse_by_activity(scored, training).collect()}
    counts = {}
    for r in training.select("user_id").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1

    def band(n):
        return "100+" if n >= 100 else "20-99" if n >= 20 else "5-19" if n >= 5 else "1-4"

    errs, users = {}, {}
    for r in scored.collect():
        b = band(counts[r["user_id"]])
        errs.setdefault(b, []).append((r["predict_combined_rating"] - r["init_combined_rating"]) ** 2)
        users.setdefault(b, set()).add(r["user_id"])
    assert set(got) == set(errs)
    for b, e in errs.items():
        assert got[b]["n_rows"] == len(e)
        assert got[b]["n_users"] == len(users[b])
        assert got[b]["rmse_blend"] == pytest.approx(math.sqrt(sum(e) / len(e)), rel=1e-9)


def test_parameter_grid_reports_four_settings_and_the_mean_baseline(spark, sf001, trained):
    _, training, test, _ = trained
    rows = {(r["reg_param"], r["max_iter"]): r for r in models.als_parameter_grid(spark, sf001).collect()}
    assert set(rows) == {(0.01, 5), (0.01, 10), (0.1, 5), (0.1, 10)}
    weights = {"review_taste": 0.25, "review_appearance": 0.1, "review_palate": 0.2, "review_aroma": 0.15, "review_overall": 0.3}
    blends = [sum(w * r[c] for c, w in weights.items()) for r in training.collect()]
    mean = sum(blends) / len(blends)
    held = [r[0] for r in q.item_mean_scores(spark, sf001).select("init_combined_rating").collect()]
    baseline = math.sqrt(sum((x - mean) ** 2 for x in held) / len(held))
    for r in rows.values():
        assert r["n_test"] == len(held)
        assert r["rmse_mean_baseline"] == pytest.approx(baseline, rel=1e-9)
    default = {r["target"]: r["rmse"] for r in models.heldout_rmse(spark, sf001).collect()}
    assert rows[(0.01, 5)]["rmse_blend"] == pytest.approx(default["blend"], rel=1e-6)
    assert len({round(r["rmse_blend"], 9) for r in rows.values()}) == 4


def test_names_are_looked_up_once_for_all_fits(spark, monkeypatch):
    kept, make = [], als._als

    class Watched:
        def __init__(self, *settings):
            self.als = make(*settings)

        def fit(self, rows):
            kept.append(rows.storageLevel.useMemory)
            return self.als.fit(rows)

    monkeypatch.setattr(als, "_als", Watched)
    rows = [(f"r{i % 5}", i % 7, *[1.0 + i % 5] * 5) for i in range(30)]
    columns = ", ".join(f"{c} double" for c in als.CRITERIA)
    model = als.MultiCriteriaALS(user="name", item="beer").fit(spark.createDataFrame(rows, f"name string, beer long, {columns}"))
    assert kept == [True] * 5
    assert model.user_table().count() == 5
