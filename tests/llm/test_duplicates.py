import pytest

from blendrec.llm.byte_dedup import remove_repeated_bytes
from blendrec.llm.components import components
from blendrec.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates
from blendrec.llm.passage_dedup import remove_repeated_passages

from . import brute_force as bf

ROWS = bf.sample_rows()


@pytest.mark.parametrize("size", [100, 30, 600])
def test_repeated_bytes_equal_brute_force(spark, size):
    got = {r.doc_id: r for r in remove_repeated_bytes(bf.corpus(spark, ROWS).repartition(5), size).collect()}
    want = bf.repeated_bytes(ROWS, size)
    assert {d: bytes(r.kept) for d, r in got.items()} == want
    assert all(r.n_bytes - r.n_removed == len(want[d]) and (r.n_spans > 0) == (r.n_removed > 0) for d, r in got.items())


@pytest.mark.parametrize("size", [50, 12])
def test_repeated_passages_equal_brute_force(spark, size):
    got = {r.doc_id: r.kept for r in remove_repeated_passages(bf.corpus(spark, ROWS).repartition(5), size).collect()}
    assert got == bf.repeated_passages(ROWS, size)


def test_near_duplicates_equal_brute_force(spark):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(bf.corpus(spark, ROWS).repartition(5)).collect()}
    assert got == bf.near_groups(ROWS)


def test_near_duplicates_with_a_passage_that_most_texts_quote(spark):
    """Hundreds of different texts share sketch words; only true copies may be grouped."""
    import random

    rng = random.Random(5)
    quote = " ".join(f"q{i}" for i in range(60))
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) + " " + quote) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(0, 400, 7)]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(bf.corpus(spark, rows)).collect()}
    assert got == {i: i - 1000 if i >= 1000 else i for i, _ in rows}


def test_one_of_each_group_stays_with_its_columns(spark):
    docs = bf.corpus(spark, [*ROWS, ROWS[0], (None, "no id"), (None, None)])
    left = remove_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = sorted(r.doc_id for r in left.collect() if r.doc_id is not None)
    assert ids == sorted(d for d, (_, group) in bf.near_groups(ROWS).items() if d == group)
    assert left.where("doc_id is null").count() == 2


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = bf.corpus(spark, [(None, text), (3, text), (3, text), (3, "other"), (4, None)])
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 0), (3, 0), (3, 80), (3, 80), (4, 0)]
    assert sorted(r.n_removed > 0 for r in remove_repeated_bytes(docs).collect()) == [False] * 3 + [True] * 2
    empty = docs.where("false")
    for operator in (remove_repeated_passages, remove_repeated_bytes, near_duplicate_groups, remove_near_duplicates):
        assert operator(empty).count() == 0


def test_components_of_chains_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (300, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}


def test_crowds_of_almost_similar_texts(spark, monkeypatch):
    """Edited copies of one invented text, many of them just too different to be linked."""
    import random

    from blendrec.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "_STRAYS", 5)
    monkeypatch.setattr(near_duplicates, "_BLOCK", 40)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(w if rng.random() > 0.015 else f"x{rng.random()}" for w in words)) for i in range(150)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(bf.corpus(spark, rows)).collect()}
    assert got == bf.near_groups(rows)
