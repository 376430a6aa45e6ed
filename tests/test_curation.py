"""The curated table's account, and beer scores against a direct solution."""

import numpy as np
import pytest
from blendrec.operators import bias, curate


def test_a_faulty_edit_displaces_nothing(spark):
    rows = [(1, 1, []), (1, 2, []), (1, 2, []), (1, 3, ["off_scale"]), (2, 1, ["off_scale"]), (2, 2, [])]
    flagged = spark.createDataFrame([(*r, 0) for r in rows], "review_id long, ingested_at int, reasons array<string>, load_date int")
    got = sorted((r["review_id"], r["ingested_at"], r["fate"]) for r in curate.with_fates(flagged).collect())
    assert got == [(1, 1, "superseded"), (1, 2, "copy"), (1, 2, "current"), (1, 3, "quarantined"), (2, 1, "quarantined"), (2, 2, "current")]


def test_adjusted_scores_solve_the_equations(spark):
    rng = np.random.default_rng(8)
    rows = [(f"u{rng.integers(40)}", int(rng.zipf(1.6)) % 25, float(rng.integers(2, 11)) / 2) for _ in range(400)]
    rows += [("alone", 99, 1.0), ("pair", 98, 5.0), ("pair", 97, 2.0), ("pair", 97, 3.0)]
    users, items = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    x = np.zeros((len(rows), len(users) + len(items)))
    for n, (u, i, _) in enumerate(rows):
        x[n, users[u]] = x[n, len(users) + items[i]] = 1
    y = np.array([r[2] for r in rows])
    want = np.linalg.solve(x.T @ x + 0.01 * np.diag(x.sum(axis=0)), x.T @ (y - y.mean()))
    scores, generosity = bias.adjusted_scores(spark.createDataFrame(rows, "u string, i long, y double"), "u", "i", "y")
    got = {r["i"]: r for r in scores.collect()}
    assert {i: r["n_reviews"] for i, r in got.items()} == {i: sum(r[1] == i for r in rows) for i in items}
    assert [got[i]["adjusted"] for i in items] == pytest.approx(list(y.mean() + want[len(users) :]), abs=1e-5)
    assert [got[i]["mean"] for i in items] == pytest.approx([np.mean([r[2] for r in rows if r[1] == i]) for i in items])
    own = {r["u"]: r["generosity"] for r in generosity.collect()}
    assert [own[u] for u in users] == pytest.approx(list(want[: len(users)]), abs=1e-5)


def test_no_ratings_have_no_scores(spark):
    scores, generosity = bias.adjusted_scores(spark.createDataFrame([], "u string, i long, y double"), "u", "i", "y")
    assert scores.count() == generosity.count() == 0


def test_a_step_sends_one_number_per_block_and_item(spark, monkeypatch):
    ratings = spark.range(3000).selectExpr("concat('u', id % 50) AS u", "id % 7 * (id % 3) AS i", "CAST(id % 5 AS double) AS y")
    whole = {r.i: r.adjusted for r in bias.adjusted_scores(ratings, "u", "i", "y")[0].collect()}
    monkeypatch.setattr(bias, "PAIRS_PER_BLOCK", 100)
    sent, sums_back = [], bias._sums_back
    monkeypatch.setattr(bias, "_sums_back", lambda blocks, values, *a: sent.append((blocks.count(), values.count())) or sums_back(blocks, values, *a))
    split = {r.i: r.adjusted for r in bias.adjusted_scores(ratings, "u", "i", "y")[0].collect()}
    assert split == pytest.approx(whole, abs=1e-5)
    pairs, blocks = ratings.select("u", "i").distinct().count(), -(-ratings.select("u", "i").distinct().count() // 100)
    assert sent and all(n == pairs and m <= blocks * len(whole) < pairs for n, m in sent)
