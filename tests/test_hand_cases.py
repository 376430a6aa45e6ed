"""Small hand-built cases with known answers, including odd rows."""

import os

import pytest

from blendrec.operators import blend, prepare

# Made-up reviews for the test: quoted commas, doubled quotes, a null in an
# unselected column, a missing name, a missing rating and a NaN rating.
REVIEWS_CSV = '''label,beer_beerid,review_taste,review_appearance,review_palate,review_aroma,review_overall,review_profilename
Pale,10,4.0,3.0,5.0,2.0,4.5,bob
"Stout, dry",20,5.0,5.0,5.0,5.0,5.0,bob
Pale,10,1.0,2.0,3.0,4.0,5.0,alice
Pale,10,2.0,2.0,2.0,2.0,2.0,alice
"The ""Big"", One",30,3.0,3.0,3.0,3.0,3.0,Zed
,20,3.5,4.0,3.0,4.5,2.5,Émile
Pale,10,4.0,4.0,4.0,4.0,4.0,
Pale,10,4.0,4.0,4.0,,4.0,aaron
Pale,10,NaN,4.0,4.0,4.0,4.0,carol
'''


def test_dense_ids_follow_code_point_order(spark):
    names = ["9", "10", "Zed", "alice", " alice", "ALICE", "Пиво", "Zoë", "b"]
    df = spark.createDataFrame([(n,) for n in names] + [("alice",), (None,)], "user_id string")
    _, dictionary = prepare.encode_users(df)
    got = [r["review_profilename"] for r in dictionary.orderBy("user_id").collect()]
    assert got == sorted(names)
    assert [r["user_id"] for r in dictionary.orderBy("user_id").collect()] == list(range(len(names)))


SCORED = [
    (0, 10, 4.0, 2.0),
    (0, 20, 2.0, 4.0),
    (0, 30, 4.0, 2.0),
    (1, 10, 5.0, 2.0),
    (1, 20, 6.0, 4.0),
    (1, 20, 6.0, 4.0),
    (1, 30, 3.0, 4.0),
    (2, 10, 1.0, 1.0),
]
WEIGHTS = {"a": 0.75, "b": 0.25}


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame(SCORED, "user_id int, beer_id long, prediction_a double, prediction_b double")
    return blend.predicted_blend(df, WEIGHTS)


def test_merge_does_not_multiply_repeated_pairs(spark, scored):
    sets = [scored.select("user_id", "beer_id", f"prediction_{c}") for c in WEIGHTS]
    merged = blend.merge_predictions(sets)
    assert merged.count() == 8
    plain = sets[0].join(sets[1], ["user_id", "beer_id"])
    assert plain.count() == 10


def test_predicted_blend_is_not_clipped(scored):
    assert max(r["predict_combined_rating"] for r in scored.collect()) == pytest.approx(5.5)


def test_weights_are_checked_at_once(spark, scored):
    with pytest.raises(ValueError):
        blend.predicted_blend(scored, {})
    with pytest.raises(ValueError):
        blend.predicted_blend(scored, {"a": float("nan")})


def test_presets(spark):
    profiles = spark.createDataFrame(
        [("p", "review_taste", 1.0), ("bad", "review_finish", 0.5), ("nul", "review_taste", None)],
        "profile_name string, criterion string, weight double",
    )
    assert blend.preset_weights(profiles, "p") == {"review_taste": 1.0}
    for name in ("bad", "nul", "missing"):
        with pytest.raises(ValueError):
            blend.preset_weights(profiles, name)
    got = {r["profile_name"]: r["reason"] for r in blend.validate_profiles(profiles).collect()}
    assert got == {"p": None, "bad": "unknown_criterion", "nul": "null_weight"}


def test_equal_mean_blends_tie_exactly(spark):
    from blendrec.operators import stats

    # Made-up current reviews: beers 1 and 2 have the same mean blend in exact
    # arithmetic (3.35 and 3.35 from different rows), beer 3 a higher one.
    def row(beer, t, a, p, r, o):
        return (beer, "Stout", t, a, p, r, o)

    rows = [row(1, 3.0, 3.5, 3.0, 4.0, 3.5)] * 3 + [row(2, 2.0, 3.0, 3.5, 4.5, 4.0), row(2, 4.0, 4.0, 2.5, 3.5, 3.0)]
    rows += [row(2, 3.0, 3.5, 3.0, 4.0, 3.5)] + [row(3, 5.0, 5.0, 5.0, 5.0, 5.0)]
    df = spark.createDataFrame(
        rows * 5, "beer_beerid long, beer_style string, review_taste double, review_appearance double, "
        "review_palate double, review_aroma double, review_overall double"
    )
    got = [(r["position"], r["beer_beerid"]) for r in stats.top_beers_per_style(df, k=3, min_reviews=1).orderBy("position").collect()]
    assert got == [(1, 3), (2, 1), (3, 2)]
    keys = df.groupBy("beer_beerid").agg(stats.blend_rank_key().alias("k")).collect()
    by_beer = {r["beer_beerid"]: r["k"] for r in keys}
    assert by_beer[1] == by_beer[2]
