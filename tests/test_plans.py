"""Physical plans: pushed filters, pruned columns, no Python in the hot path, no Cartesian products."""

from blendrec.plans import models, queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan(q.drop_incomplete(spark, sf001))
    assert "PushedFilters: [IsNotNull(beer_beerid), IsNotNull(review_profilename)" in text
    assert "review_text" not in text
