"""Models in later runs: new reviewers, exported versions, past years and text keys."""

import datetime as dt
import os

import numpy as np
import pytest
from blendrec.operators import als, fold_in
from blendrec.plans import common, models
from blendrec.spec import CRITERIA, RAW_ITEM, RAW_USER

WEIGHTS = {"review_taste": 0.25, "review_appearance": 0.10, "review_palate": 0.20, "review_aroma": 0.15, "review_overall": 0.30}


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.trained(spark, sf001)


def test_returning_reviewers_solve_their_equations(spark, sf001, monkeypatch):
    monkeypatch.setattr(fold_in, "RATINGS_PER_PART", 3)
    kept = {}

    def fit(self, training):
        kept["model"] = works(self, training)
        return kept["model"]

    works = als.MultiCriteriaALS.fit
    monkeypatch.setattr(als.MultiCriteriaALS, "fit", fit)
    rows = models.refresh_user_factors(spark, sf001).collect()
    items, users = ({(r["criterion"], r["id"]): np.array(r["features"]) for r in rows if r["side"] == side} for side in ("item", "user"))
    # The beers keep the factors they were trained with.
    as_trained = {(r["criterion"], r["id"]): np.array(r["features"]) for r in kept["model"].factors().where("side = 'item'").collect()}
    assert set(items) == set(as_trained) and all((items[k] == as_trained[k]).all() for k in items)
    ratings, back = {}, set()
    for r in common.complete_records(spark, sf001).collect():
        back |= {r[RAW_USER]} if r["load_date"] >= models.REFRESH_SINCE else set()
        if ("review_taste", str(r[RAW_ITEM])) in items:
            ratings.setdefault(r[RAW_USER], []).append(r)
    assert {u for _, u in users} == back & set(ratings)
    for (criterion, name), u in users.items():
        v = np.array([items[criterion, str(r[RAW_ITEM])] for r in ratings[name]])
        right = v.T @ np.array([r[criterion] for r in ratings[name]])
        left = (v.T @ v + 0.01 * len(v) * np.eye(10)) @ u
        assert np.linalg.norm(left - right) <= 1e-4 * np.linalg.norm(right)


def _record(review, name, written, arrived, rating, beer=1):
    times = [dt.datetime.fromisoformat(t) for t in (written, arrived)]
    return (review, name, beer, *[float(rating)] * 5, *times)


RECORD = f"review_id long, {RAW_USER} string, {RAW_ITEM} long, {', '.join(f'{c} double' for c in CRITERIA)}, review_time timestamp, ingested_at timestamp"
