"""Similar beers against a plain restatement, with a reviewer whose beers are compared in several tasks."""

import itertools
import math
import random

from blendrec.operators import similarity


def _plain(rows, top_n=10, least_shared=3):
    scores = {}
    for user, item, score in rows:
        scores.setdefault(user, {}).setdefault(item, []).append(score)
    off = {}
    for user, items in scores.items():
        own = {i: sum(s) / len(s) for i, s in items.items()}
        mean = sum(own.values()) / len(own)
        off[user] = {i: s - mean if abs(s - mean) > 1e-9 else 0.0 for i, s in own.items()}
    length = {}
    for items in off.values():
        for i, d in items.items():
            length[i] = length.get(i, 0.0) + d * d
    out = set()
    for a in length:
        found = []
        for b in length:
            shared = [u for u in off if a in off[u] and b in off[u]]
            if a != b and len(shared) >= least_shared and length[a] and length[b]:
                s = round(sum(off[u][a] * off[u][b] for u in shared) / math.sqrt(length[a]) / math.sqrt(length[b]), 9)
                if s > 0:
                    found.append((-s, b, len(shared)))
        out |= {(a, p, b, -s, n) for p, (s, b, n) in enumerate(sorted(found)[:top_n], 1)}
    return out


def test_equals_the_plain_restatement(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_PER_CHUNK", 4)
    rng = random.Random(3)
    rows = [("busy", i, rng.choice([1.0, 2.0, 4.0, 5.0])) for i in range(40)]
    rows += [(f"u{u}", rng.randrange(40), rng.choice([1.0, 2.0, 4.0, 5.0])) for u in range(30) for _ in range(9)]
    rows += [("one beer", 5, 3.0), ("likes all", 6, 4.0), ("likes all", 7, 4.0), ("likes all", 99, 4.0)]
    scores = spark.createDataFrame(rows, "user string, item long, score double")
    got = {tuple(r) for r in similarity.similar_items(scores, "user", "item", "score").collect()}
    want = _plain(rows)
    assert len(want) > 100 and {g[:3] for g in got} == {w[:3] for w in want}
    assert {(a, b): s for a, _, b, s, _ in got} == {(a, b): s for a, _, b, s, _ in want}
    # The same value stands on both sides.
    by_pair = {(g[0], g[2]): g[3] for g in got}
    assert all(by_pair[a, b] == by_pair[b, a] for a, b in itertools.permutations(range(40), 2) if (a, b) in by_pair and (b, a) in by_pair)


def test_no_scores_give_no_rows(spark):
    none = spark.createDataFrame([], "user string, item long, score double")
    assert similarity.similar_items(none, "user", "item", "score").count() == 0


def test_a_busy_reviewer_is_spread_over_keys(spark):
    rows = spark.range(3000).selectExpr("'busy' AS user", "id AS item", "id % 5 + 0.0 AS score")
    deviating = similarity.deviations(rows, "user", "item", "score")
    assert {r[0] for r in deviating.select("_chunks").distinct().collect()} == {math.ceil(3000 / similarity.ITEMS_PER_CHUNK)}
    assert similarity.shared_pairs(deviating, "user", "item").count() == 3000 * 2999 // 2


def test_scores_are_sent_by_block_and_not_by_pair(spark, monkeypatch):
    """A busy reviewer's many pairs are added up where they are found; what is shuffled grows with the scores."""
    monkeypatch.setattr(similarity, "PAIRS_AT_ONCE", 1000)
    rows = spark.range(4 * 600).selectExpr("id % 4 AS user", "id div 4 AS item", "(id * 7) % 5 + 0.0 AS score")
    pairs = similarity.shared_pairs(similarity.deviations(rows, "user", "item", "score"), "user", "item", least_shared=4)
    assert pairs.where("n_shared = 4 AND a < b").distinct().count() == 600 * 599 // 2
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")]
