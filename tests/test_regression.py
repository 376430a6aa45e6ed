"""Grouped least squares against a direct fit, and the cases without a single best fit."""

import random

import numpy as np
import pytest

from blendrec.operators import regression
from blendrec.plans import common, queries

FEATURES = ["a", "b"]


def _fit(spark, rows):
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    return {r["g"]: r for r in regression.fit_by_group(df, "g", "y", FEATURES, ["wa", "wb"]).collect()}


def test_styles_equal_a_direct_fit(spark, sf001):
    drivers = ["review_taste", "review_appearance", "review_palate", "review_aroma"]
    groups = {}
    for r in common.current(spark, sf001).select("beer_style", *drivers, "review_overall").collect():
        groups.setdefault(r[0], []).append(list(r)[1:])
    got = {r["beer_style"]: r for r in queries.criteria_weights_by_style(spark, sf001).collect()}
    assert set(got) == set(groups)
    single = 0
    for style, rows in groups.items():
        m = np.array(rows)
        x = np.hstack([np.ones((len(m), 1)), m[:, :4]])
        assert got[style]["n_reviews"] == len(m)
        if np.linalg.matrix_rank(x) < 5:
            assert list(got[style])[2:] == [None] * 6
            continue
        single += 1
        beta = np.linalg.lstsq(x, m[:, 4], rcond=None)[0]
        left, spread = ((m[:, 4] - x @ beta) ** 2).sum(), ((m[:, 4] - m[:, 4].mean()) ** 2).sum()
        assert list(got[style])[2:7] == pytest.approx(list(beta), rel=1e-7, abs=1e-7)
        assert got[style]["r_squared"] == pytest.approx(1 - left / spread, abs=1e-9)
    assert single > 10


def test_ambiguous_fits_are_null(spark):
    rng = random.Random(1)
    points = [(rng.randrange(11) / 2, rng.randrange(11) / 2) for _ in range(50)]
    rows = [("too few", 1.0, 2.0, 3.0), ("too few", 2.0, 1.0, 4.0)]
    rows += [("constant", a, 4.5, a) for a, _ in points]
    rows += [("follows", a, a / 2 + 0.3, a) for a, _ in points]
    rows += [("flat", a, b, 3.5) for a, b in points]
    rows += [("exact", a, b, 0.5 + 2 * a - b) for a, b in points]
    rng.shuffle(rows)
    got = _fit(spark, rows)
    for g, n in (("too few", 2), ("constant", 50), ("follows", 50)):
        assert list(got[g])[1:] == [n, None, None, None, None]
    assert list(got["flat"])[2:] == [3.5, 0.0, 0.0, None]
    assert list(got["exact"])[2:] == [0.5, 2.0, -1.0, 1.0]
    assert _fit(spark, []) == {}
