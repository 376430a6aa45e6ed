"""Distributed numbering equals numbering a sorted list, for any partition count."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blendrec.operators import prepare

# Made-up reviewer names for the test: any text, including spaces, case
# variants and non-ASCII letters.
NAMES = st.lists(st.text(min_size=0, max_size=6), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=NAMES, parts=st.integers(min_value=1, max_value=9))
def test_dense_index_matches_sorted_enumeration(spark, names, parts):
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    got = {r["name"]: r["code"] for r in prepare.dense_index(df, "name", "code", num_partitions=parts).collect()}
    want = {n: i for i, n in enumerate(sorted(set(names), key=lambda x: x.encode("utf-8")))}
    assert got == want


def test_largest_before_follows_the_order_across_ranges(spark):
    from blendrec.operators.ordering import largest_before

    values = [(i, (i * 37) % 101 if i % 9 else None) for i in range(200)]
    got = {r["t"]: r["m"] for r in largest_before(spark.createDataFrame(values, "t int, v int"), "t", "v", "m").collect()}
    assert got == {i: max((v for _, v in values[:i] if v is not None), default=None) for i, _ in values}
