"""Features and suggestions built only from what was known at a past instant."""

import datetime as dt
from blendrec.operators import features
from blendrec.operators.als import MultiCriteriaALS
from blendrec.plans import models
from blendrec.spec import CRITERIA

DAY = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "review_id long, review_profilename string, beer_beerid long, beer_style string, review_time timestamp, ingested_at timestamp, "
    + ", ".join(f"{c} double" for c in CRITERIA)
)


def review(review_id, name, beer, written, delivered, rating, style="Stout"):
    """A record with one rating for all criteria; times are in days."""
    return (review_id, name, beer, style, DAY + dt.timedelta(days=written), DAY + dt.timedelta(days=delivered), *[rating] * 5)


def test_edits_count_from_their_delivery_on(spark):
    rows = [
        review(1, "a", 10, 0, 1, 2.0),
        review(1, "a", 10, 0, 5, 4.0),
        review(1, "a", 10, 0, 8, None),  # An edit without ratings hides the review.
        review(2, "b", 10, 1, 1, 3.0),  # Written when the first was delivered: not known yet.
        review(3, "b", 10, 3, 3, 5.0),
        review(4, "b", 10, 6, 6, 1.0, style="Porter"),
        review(5, "a", 10, 9, 9, 1.0),
        review(6, None, 10, 2, 2, 1.0),
        review(7, "c", 11, 9, 20, 1.0),
        review(7, "c", 11, 21, 22, 2.0),  # Moved to a later time than its own first delivery.
    ]
    found = features.known_when_written(spark.createDataFrame(rows + rows[:3], SCHEMA))
    got = {r.review_id: (r.n_beer, r.mean_beer, r.n_reviewer, r.n_reviewer_style) for r in found.collect()}
    assert got == {
        2: (0, None, 0, 0),
        3: (2, 2.5, 1, 1),
        4: (3, 4.0, 2, 0),
        5: (3, 3.0, 0, 0),
        7: (0, None, 0, 0),
    }


def test_a_popular_beer_is_counted_period_by_period(spark):
    rows = [review(i, f"r{i % 3}", 10, 20 * i, 20 * i + 15 * (i % 4), float(i % 5)) for i in range(40)]
    rows += [review(i, f"r{i % 3}", 10, 20 * i, 20 * i + 90, 5.0) for i in range(0, 40, 7)]
    reviews = spark.createDataFrame(rows, SCHEMA)
    whole, split = (sorted(map(tuple, features.known_when_written(reviews, most).collect())) for most in (100, 10))
    assert len(whole) == 40 and split == whole


def _shuffled_rows(plan):
    """Rows written by the exchanges of a plan that has run."""
    name = plan.nodeName()
    inner = plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan() if name.endswith("QueryStage") else None
    if inner is not None:
        return _shuffled_rows(inner)
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(_shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_versions_are_dealt_out_once_per_feature(spark):
    rows = [review(i, f"r{i % 50}", i % 70, i, i + 1, 3.0) for i in range(1000)]
    found = features.known_when_written(spark.createDataFrame(rows, SCHEMA))
    assert len(found.collect()) == 1000
    # Each review once for each of the three features, there and back, and once for its own columns; besides, the groups' sizes.
    assert _shuffled_rows(found._jdf.queryExecution().executedPlan()) < 10_000


def test_no_reviews_have_no_features(spark):
    assert features.known_when_written(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hits_are_among_the_suggested_and_the_later(spark, odd):
    rows = models.request_replay_job(spark, odd).collect()
    assert rows and all(max(r.n_hits, r.n_hits_popular) <= min(r.n_suggested, r.n_later) for r in rows)
