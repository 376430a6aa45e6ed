"""Streaming jobs on small made-up drops equal their batch counterparts, across a restart."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from blendrec.operators import quality, versions
from blendrec.sources import schemas
from blendrec.streaming import reviews as rs

T0 = dt.datetime(2024, 1, 10)


def _review(rid, hours_in, written_days_before, name="ann", beer=1, overall=4.0, taste=4.0):
    at = T0 + dt.timedelta(hours=hours_in)
    return (
        rid, 7, "Brew", at - dt.timedelta(days=written_days_before), overall, 3.5, 3.0, name, "Stout",
        4.0, taste, "Beer", 5.0, beer, "text", at, at.date(),
    )


# Made-up deliveries for the test, in arrival order: copies, an edit, a late
# record, rows missing a name or a rating, a NaN rating, an off-scale value,
# an unknown beer and two names first seen at the same moment.
DROPS = [
    [_review(1, 0, 0.1), _review(1, 0, 0.1), _review(2, 1, 0.2, name="bob", beer=2)],
    [_review(3, 2, 0.1, name=None), _review(4, 3, 10.0, name="cy", beer=3), _review(5, 3, 0.1, name="Ann ", overall=float("nan"))],
    [_review(1, 30, 1.3, overall=2.0), _review(6, 31, 0.1, name="dee", beer=99), _review(7, 31, 0.1, name="al", taste=0.0)],
    [_review(8, 40, 0.1, name="zed", beer=2), _review(9, 40, 0.1, name="abe", beer=2), _review(2, 41, 1.7, name="bob", beer=2, overall=None)],
]


@pytest.fixture()
def drops(spark):
    return [spark.createDataFrame(d, schemas.REVIEWS) for d in DROPS]


@pytest.fixture()
def all_rows(spark):
    return spark.createDataFrame([r for d in DROPS for r in d], schemas.REVIEWS)


def _run(spark, tmp_path, drops, start):
    staged = os.path.join(tmp_path, "staged")
    landing = os.path.join(tmp_path, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(tmp_path, "checkpoint")
    for i, d in enumerate(drops):
        d.coalesce(1).write.parquet(os.path.join(staged, str(i)))
    for half in (range(0, 2), range(2, len(drops))):
        for i in half:
            src = [f for f in os.listdir(os.path.join(staged, str(i))) if f.endswith(".parquet")][0]
            dst = os.path.join(landing, f"drop-{i:03d}.parquet")
            shutil.copyfile(os.path.join(staged, str(i), src), dst)
            os.utime(dst, (1_700_000_000 + i * 60,) * 2)
        query = start(rs.review_stream(spark, landing), checkpoint)
        query.awaitTermination()
        assert query.exception() is None


def _rows(df):
    return sorted(tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in df.collect())


def test_prepare_stream(spark, tmp_path, drops, all_rows):
    out = os.path.join(tmp_path, "out")
    _run(spark, tmp_path, drops, lambda s, c: rs.start_prepare(s, out, c))
    assert _rows(spark.read.parquet(out)) == _rows(rs.complete_rows(all_rows))


def test_dedupe_stream(spark, tmp_path, drops, all_rows):
    job = rs.DistinctVersions(spark, os.path.join(tmp_path, "out"))
    _run(spark, tmp_path, drops, lambda s, c: rs.start_dedupe(s, job, c))
    assert _rows(job.table()) == _rows(versions.dedupe_exact(all_rows))


def test_dedupe_keeps_reviews_of_a_drop_that_lands_days_late(spark, tmp_path, drops, all_rows):
    # Made up for the test: the last drop lands first, the first one last and then again.
    job = rs.DistinctVersions(spark, os.path.join(tmp_path, "out"))
    _run(spark, tmp_path, [*drops[::-1], drops[0]], lambda s, c: rs.start_dedupe(s, job, c))
    assert _rows(job.table()) == _rows(versions.dedupe_exact(all_rows))


def test_upsert_of_scattered_ids_survives_a_stop_between_its_writes(spark, tmp_path, monkeypatch):
    # Made up for the test: ids far apart, and a batch that stops after its first write.
    first = spark.createDataFrame([_review(-(2**62), 0, 0.1), _review(5, 0, 0.1), _review(2**62, 0, 0.1)], schemas.REVIEWS)
    edit = spark.createDataFrame([_review(5, 9, 0.1, overall=1.0)], schemas.REVIEWS)
    table = rs.LatestVersions(spark, os.path.join(tmp_path, "t"), os.path.join(tmp_path, "d"))
    table.merge(first, 0)
    with monkeypatch.context() as stop:
        stop.setattr(table.versions, "write", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.merge(edit, 1)
    assert _rows(table.table()) == _rows(first)
    table.merge(edit, 1)
    assert _rows(table.table()) == _rows(versions.latest_versions(first.unionByName(edit)))
    assert table.beer_stats().first()["mean_overall"] == 3.0


def test_merging_deals_out_each_record_once(spark, tmp_path, monkeypatch):
    first = spark.createDataFrame([_review(i, 0, 0.1) for i in range(20)], schemas.REVIEWS)
    edits = spark.createDataFrame([_review(i, 9, 0.1, overall=1.0) for i in range(5)], schemas.REVIEWS)
    table = rs.LatestVersions(spark, os.path.join(tmp_path, "t"), os.path.join(tmp_path, "d"))
    table.merge(first, 0)
    plans, write = [], table.versions.write

    def seen(rows, batch_id):
        plans.append(rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        write(rows, batch_id)

    monkeypatch.setattr(table.versions, "write", seen)
    table.merge(edits, 1)
    assert plans[0].count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plans[0]
    assert _rows(table.table()) == _rows(versions.latest_versions(first.unionByName(edits)))


def test_quarantine_stream(spark, tmp_path, drops, all_rows):
    beers = spark.createDataFrame([(1,), (2,), (3,)], "beer_id long")
    out = os.path.join(tmp_path, "out")
    _run(spark, tmp_path, drops, lambda s, c: rs.start_quarantine(s, beers, out, c))
    want = quality.quarantine_rows(quality.flag_reviews(all_rows, beers))
    assert _rows(rs.quarantined(spark, out)) == _rows(want)
    assert spark.read.parquet(out).count() == all_rows.count()


def test_upsert_and_running_stats(spark, tmp_path, drops, all_rows):
    table = rs.LatestVersions(spark, os.path.join(tmp_path, "t"), os.path.join(tmp_path, "d"))
    _run(spark, tmp_path, drops, lambda s, c: rs.start_latest_versions(s, table, c))
    assert _rows(table.table()) == _rows(versions.latest_versions(all_rows))
    current = versions.current_reviews(all_rows)
    want = current.groupBy("beer_beerid").agg(F.count("*"), F.avg("review_overall"))
    got = table.beer_stats().select("beer_beerid", "n_reviews", "mean_overall")
    assert _rows(got) == _rows(want)


def test_late_reviews_and_daily_counts(spark, tmp_path, drops, all_rows):
    job = rs.LateReviews(spark, os.path.join(tmp_path, "late"))
    _run(spark, tmp_path, drops, lambda s, c: rs.start_late_reviews(s, job, c))
    late = job.late_rows().collect()
    assert [r["review_id"] for r in late] == [4]
    assert job.on_time_rows().count() + len(late) == all_rows.count()
    assert _rows(job.on_time_rows()) == _rows(all_rows.where("review_id <> 4"))
    assert late[0]["watermark"] == T0 + dt.timedelta(hours=2) - dt.timedelta(days=0.1) - dt.timedelta(days=3)
    counts = {r["day"]: (r["n_reviews"], r["n_rows"]) for r in job.daily_counts().collect()}
    assert sum(n for _, n in counts.values()) == all_rows.count() - 1
    assert counts[(T0 - dt.timedelta(days=0.1)).date()] == (3, 5)


def test_late_reviews_with_missing_times(spark, tmp_path):
    # Made up for the test: records without a writing or arrival time, one on its watermark and one just behind it.
    rows = [list(_review(i, hours, days)) for i, (hours, days) in enumerate([(0, 0.5), (0, 0.5), (5, 0.5), (5, 0.5), (6, 3.5 + 1 / 24), (6, 3.5 + 1.001 / 24), (30, 2), (30, 9)])]
    rows[1][3] = rows[3][3] = rows[6][15] = None
    job = rs.LateReviews(spark, os.path.join(tmp_path, "late"))
    batches = [spark.createDataFrame(part, schemas.REVIEWS) for part in (rows[:6], [], rows[6:])]
    for batch_id, batch in enumerate(batches):
        job.process(batch, batch_id)
    mark = T0 + dt.timedelta(hours=5) - dt.timedelta(days=3.5)
    assert {r["review_id"]: r["watermark"] for r in job.late_rows().collect()} == {5: mark, 7: mark}
    assert sorted(r["review_id"] for r in job.on_time_rows().collect()) == [0, 1, 2, 4]
    counts = {r["day"]: (r["n_reviews"], r["n_rows"]) for r in job.daily_counts().collect()}
    assert counts == {None: (0, 1), dt.date(2024, 1, 6): (1, 1), dt.date(2024, 1, 9): (2, 2)}


def test_records_newer_than_their_days_watermarks_stay_in_place(spark, tmp_path, all_rows):
    marks = spark.createDataFrame([(T0, T0)], "ingested_at timestamp, watermark timestamp")
    on_time, _ = rs.LateReviews(spark, os.path.join(tmp_path, "late"))._split(all_rows, marks)
    newer = on_time._jdf.queryExecution().executedPlan().initialPlan().children().head().toString()
    assert "BroadcastHashJoin" in newer and "hashpartitioning(ingested_at" not in newer


def test_days_are_counted_from_what_is_already_worked_out(spark, tmp_path, drops, monkeypatch):
    job = rs.LateReviews(spark, os.path.join(tmp_path, "late"))
    job.process(drops[0], 0)
    sources, write = [], job.daily.write

    def seen(daily, batch_id):
        leaves = daily._jdf.queryExecution().withCachedData().collectLeaves()
        sources.extend(leaves.apply(i).nodeName().split()[0] for i in range(leaves.size()))
        write(daily, batch_id)

    monkeypatch.setattr(job.daily, "write", seen)
    job.process(drops[2], 1)
    assert sources == ["InMemoryRelation"] * 2


def test_incremental_dictionary(spark, tmp_path, drops):
    job = rs.UserDictionary(spark, os.path.join(tmp_path, "dict"))
    _run(spark, tmp_path, drops, lambda s, c: rs.start_user_dictionary(s, job, c))
    got = {r["review_profilename"]: r["user_id"] for r in job.table().collect()}
    assert got == {"ann": 0, "bob": 1, "cy": 2, "dee": 3, "al": 4, "zed": 5, "abe": 6}


def test_replayed_batches_change_nothing(spark, tmp_path, drops, all_rows):
    table = rs.LatestVersions(spark, os.path.join(tmp_path, "t"), os.path.join(tmp_path, "d"))
    late = rs.LateReviews(spark, os.path.join(tmp_path, "late"))
    users = rs.UserDictionary(spark, os.path.join(tmp_path, "dict"))
    for batch_id, d in enumerate(drops):
        for _ in range(2):
            table.merge(d, batch_id)
            late.process(d, batch_id)
            users.process(d, batch_id)
    assert _rows(table.table()) == _rows(versions.latest_versions(all_rows))
    current = versions.current_reviews(all_rows)
    want = current.groupBy("beer_beerid").agg(F.count("*"), F.avg("review_overall"))
    assert _rows(table.beer_stats().select("beer_beerid", "n_reviews", "mean_overall")) == _rows(want)
    assert [r["review_id"] for r in late.late_rows().collect()] == [4]
    assert sum(r["n_rows"] for r in late.daily_counts().collect()) == all_rows.count() - 1
    assert users.table().count() == 7
