"""Hard negatives against a search over all rows; small blocks, so that bounds leave some unread."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blendrec.llm import hard_negatives as hn


def _expected(rows, anchors, k=5, percent=80):
    ok = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in ok), default=0)
    whole = {i: np.floor(np.array([*v, *[0.0] * (width - len(v))]) * 256).astype(int) for i, v, _ in ok}
    label, found = {i: l for i, _, l in ok}, set()
    for a in filter(anchors, whole):
        scored = sorted((-int(whole[a] @ v), i) for i, v in whole.items() if i != a)
        for p, positive in [s for s in scored if label[s[1]] == label[a]][:k]:
            hard = [(i, -s) for s, i in scored if label[i] != label[a] and -percent * p <= -100 * s <= -100 * p][:k]
            found |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard, 1)}
    return found


SCHEMA = "vec_id long, embedding array<float>, label int, id string, block string, at string"


def _mine(spark, rows, anchors):
    frame = spark.createDataFrame([(*r, "x", "y", None) for r in rows], SCHEMA)
    return [tuple(r) for r in hn.mine(frame, anchors).collect()]


def test_equals_a_search_over_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hn, "ZONES_AT_ONCE", 8)
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in centres[i % 8]], rng.randrange(3)) for i in range(400)]
    rows += [(400 + i, rows[3][1], i % 2) for i in range(90)]  # one vector many times: ties go by id
    rows += [(900, None, 1), (901, [1.0, None, 0, 0, 0, 0], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 2), (904, [1.0] * 6, None)]
    rows += [(905, [2.0, 1.0], 1), (906, [], 2), (None, [1.0] * 6, 1), (910, [0.0] * 6, 7)]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    rng.shuffle(rows)
    got = _mine(spark, rows, F.col("id") % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == _expected(rows, lambda i: i % 10 == 0)


def test_far_blocks_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    near = [(i, [1.0 + i / 1000, 0.0], i % 2) for i in range(200)]
    far = [(1000 + i, [-5.0 - i / 1000, 1.0], i % 2) for i in range(200)]
    blocks = hn.write_blocks(hn._valid(spark.createDataFrame(near + far, "vec_id long, embedding array<float>, label int"), "vec_id", "embedding", "label"))
    anchor = blocks.where("id = 3").drop("block").withColumns({"least": F.array(F.lit(60_000.0)), "most": F.array(F.lit(float("inf")))})
    read = {r["at"] for r in hn._blocks_to_read(anchor, hn.zone_maps(blocks)).collect()}
    held = {r["block"] for r in blocks.where("id < 1000").select("block").distinct().collect()}
    assert read and read <= held and blocks.select("block").distinct().count() > len(read)


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hn.hilbert_keys(cells, bits)
    ordered = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_tables_without_usable_rows(spark):
    everything = F.lit(True)
    assert _mine(spark, [], everything) == []
    assert _mine(spark, [(1, None, 1)], everything) == []
    assert _mine(spark, [(1, [1.0], 1), (2, [], 2)], everything) == []
    assert _mine(spark, [(1, [], 1), (2, [], 1), (3, [], 2)], F.col("id") == 1) == [(1, 2, 1, 3, 0, 0)]
