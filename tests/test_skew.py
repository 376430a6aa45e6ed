"""A hot key holding a third of all rows changes nothing in the results."""

import random

from blendrec.operators import prepare


def _skewed(spark):
    # Made-up scores for the test; user 0 holds a third of the rows.
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = 0 if i % 3 == 0 else rng.randrange(1, 200)
        beer = 1 if i % 2 == 0 else rng.randrange(2, 400)
        score = round(rng.uniform(1, 5), 2)
        rows.append((user, beer, score))
    # Repeats of a pair share one score, as scored repeats do.
    scores = {}
    rows = [(u, b, scores.setdefault((u, b), s)) for u, b, s in rows]
    return rows, spark.createDataFrame(rows, "user_id int, beer_id long, predict_combined_rating double")


def test_dense_ids_with_a_hot_name(spark):
    names = ["hot"] * 1000 + [f"user{i:04d}" for i in range(500)] + ["Hot", " hot"]
    df = spark.createDataFrame([(n,) for n in names], "user_id string")
    encoded, dictionary = prepare.encode_users(df)
    want = {n: i for i, n in enumerate(sorted(set(names)))}
    assert {r["review_profilename"]: r["user_id"] for r in dictionary.collect()} == want
    assert encoded.where("user_id = {}".format(want["hot"])).count() == 1000
