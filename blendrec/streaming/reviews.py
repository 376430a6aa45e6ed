"""Streaming jobs over review records arriving as files in a landing folder.

Records arrive in delivery order, ``(ingested_at, review_id)`` ascending, in
micro-batches of any size. Every job keeps its progress in a checkpoint
folder, so a stopped job started again with the same checkpoint neither loses
nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blendrec.functions import all_given, utc_day, weighted_sum
from blendrec.operators import quality, versions
from blendrec.operators.ordering import global_position, largest_before
from blendrec.sources import schemas
from blendrec.spec import CRITERIA, DEFAULT_WEIGHTS, RAW_ITEM, RAW_USER
from blendrec.streaming.batch_log import BatchLog, KeyedBatchLog

LATE_AFTER = "3 days"
LATE_AFTER_US = 3 * 24 * 3600 * 1_000_000


def review_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Review records read as a stream from Parquet drop files, oldest file first.

    With ``files_per_batch=None`` a micro-batch takes every file that is new,
    for drops that are folders of many part files.
    """
    reader = spark.readStream.schema(schemas.REVIEWS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


@contextmanager
def _persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep a table that several outputs are made from, until all are written."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    writer = writer.format("parquet").option("path", sink["path"]).outputMode("append")
    if sink.get("partition_by"):
        writer = writer.partitionBy(*sink["partition_by"])
    return writer.start()


# Complete rating rows -------------------------------------------------------

def complete_rows(reviews: DataFrame) -> DataFrame:
    """Records with a beer, a reviewer and five present ratings, keyed by review."""
    return reviews.where(all_given(CRITERIA, other=(RAW_ITEM, RAW_USER))).select(
        "review_id", "ingested_at", F.col(RAW_ITEM).alias("beer_id"), *CRITERIA, RAW_USER
    )


def start_prepare(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every complete arriving record to a Parquet folder."""
    return _start(complete_rows(stream), checkpoint, trigger, path=out_dir)


# Re-delivered copies --------------------------------------------------------

class DistinctVersions:
    """Keep each version (review_id, ingested_at) once, however late its copies or itself arrive.

    A batch is compared with the stored versions of its own span of ingestion
    times; the scan skips the files outside it. No record is dropped for being
    late, and no state grows in memory.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.log = BatchLog(spark, out_dir, schemas.REVIEWS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        at = F.col("ingested_at")
        rows = versions.dedupe_exact(batch.select(*schemas.REVIEWS.fieldNames()))
        lo, hi = (F.timestamp_micros(F.lit(t)) for t in batch.agg(F.unix_micros(F.min(at)), F.unix_micros(F.max(at))).first())
        stored = self.log.read_before(batch_id).where(at.between(lo, hi) | at.isNull())
        stored = stored.select(*[F.col(c).alias(f"_{c}") for c in versions.VERSION_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in versions.VERSION_KEY]
        self.log.write(rows.join(stored, same, "left_anti"), batch_id)

    def table(self) -> DataFrame:
        """Every version that arrived, once."""
        return self.log.read().select(*schemas.REVIEWS.fieldNames())


def start_dedupe(stream: DataFrame, job: DistinctVersions, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start storing each arriving version once."""
    return _start(stream, checkpoint, trigger, foreach_batch=job.process)


# Validation ----------------------------------------------------------------

def start_quarantine(stream: DataFrame, beers: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving records against the static catalogue; each record goes to
    exactly one of ``status=clean`` and ``status=quarantine`` (with its reasons)."""
    flagged = quality.flag_reviews(stream, beers)
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    out = flagged.select(*schemas.REVIEWS.fieldNames(), "reasons", status.alias("status"))
    return _start(out, checkpoint, trigger, path=out_dir, partition_by=["status"])


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined records, with their reasons, from a validation output folder."""
    return spark.read.parquet(out_dir).where(F.col("status") == "quarantine").select("review_id", "ingested_at", "reasons")


# Latest versions and running beer statistics ---------------------------------

_DELTA = T.StructType(
    [
        T.StructField(RAW_ITEM, T.LongType()),
        T.StructField("d_reviews", T.LongType()),
        T.StructField("d_overall", T.DoubleType()),
        T.StructField("d_blend", T.DoubleType()),
    ]
)


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    """A version's share of its beer's statistics: counted only when all ratings are present."""
    ok = all_given(CRITERIA)
    s = F.lit(sign)
    return df.select(
        RAW_ITEM,
        (F.when(ok, F.lit(1)).otherwise(F.lit(0)) * s).cast("long").alias("d_reviews"),
        (F.when(ok, F.col("review_overall")).otherwise(F.lit(0.0)) * s).alias("d_overall"),
        (F.when(ok, weighted_sum(DEFAULT_WEIGHTS)).otherwise(F.lit(0.0)) * s).alias("d_blend"),
    )


class LatestVersions:
    """The current version of every review, and statistics of the current versions.

    Each micro-batch adds the versions that are newer than the stored ones
    to an append-only log, together with the change they make to each beer's
    statistics (new version in, superseded version out). Readers take the
    newest version of each review. Nothing stored is ever rewritten or
    removed, so a stop at any moment loses nothing, and a replayed batch
    derives the same output from earlier batches and replaces its own.
    """

    def __init__(self, spark: SparkSession, versions_dir: str, deltas_dir: str):
        self.versions = BatchLog(spark, versions_dir, schemas.REVIEWS)
        self.deltas = BatchLog(spark, deltas_dir, _DELTA)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        columns, at = schemas.REVIEWS.fieldNames(), F.col("ingested_at")
        # The span of ids lets the scan skip stored files outside it.
        lo, hi = batch.agg(F.min("review_id"), F.max("review_id")).first()
        stored = self.versions.read_before(batch_id).where(F.col("review_id").between(lo, hi))
        stored = stored.select("review_id", "ingested_at", RAW_ITEM, *CRITERIA, F.lit(True).alias("stored"))
        # Dealt out once, in the ranges of ids that the files have.
        rows = batch.select(*columns, F.lit(False).alias("stored")).unionByName(stored, allowMissingColumns=True).repartitionByRange("review_id")
        review = Window.partitionBy("review_id")
        old = F.max(F.when(F.col("stored"), F.struct("ingested_at", RAW_ITEM, *CRITERIA))).over(review)
        newest_first = F.row_number().over(review.orderBy(at.desc(), F.col("stored").desc()))
        newer = rows.withColumn("old", old).withColumn("_n", newest_first).where("_n = 1 AND NOT stored").select(*columns, "old").persist()
        try:
            delta = _contribution(newer, 1).unionByName(_contribution(newer.where("old IS NOT NULL").select("old.*"), -1))
            delta = delta.groupBy(RAW_ITEM).agg(*[F.sum(c).alias(c) for c in ("d_reviews", "d_overall", "d_blend")])
            self.deltas.write(delta, batch_id)
            self.versions.write(newer, batch_id)
        finally:
            newer.unpersist()

    def table(self) -> DataFrame:
        """The newest version of every review."""
        return versions.latest_versions(self.versions.read().select(*schemas.REVIEWS.fieldNames()))

    def beer_stats(self) -> DataFrame:
        """Per beer: current reviews, mean overall rating and mean blend, from the logged changes."""
        totals = self.deltas.read().groupBy(RAW_ITEM).agg(
            F.sum("d_reviews").alias("n_reviews"), F.sum("d_overall").alias("s_overall"), F.sum("d_blend").alias("s_blend")
        )
        return totals.where(F.col("n_reviews") > 0).select(
            RAW_ITEM,
            "n_reviews",
            (F.col("s_overall") / F.col("n_reviews")).alias("mean_overall"),
            (F.col("s_blend") / F.col("n_reviews")).alias("mean_blend"),
        )


def start_latest_versions(stream: DataFrame, table: LatestVersions, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start merging the stream into a latest-version table."""
    return _start(stream, checkpoint, trigger, foreach_batch=table.merge)


# Late records and daily counts ----------------------------------------------

_FRONTIER = T.StructType(
    [
        T.StructField("frontier_at", T.TimestampType()),
        T.StructField("max_before", T.TimestampType()),
        T.StructField("max_at", T.TimestampType()),
    ]
)
_LATE = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("review_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
    ]
)
_SEEN = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("month", T.DateType()),
    ]
)
_DAILY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("d_reviews", T.LongType()),
        T.StructField("d_rows", T.LongType()),
    ]
)


class LateReviews:
    """Flag records that arrive behind the event-time watermark, and count the rest per day.

    A record's watermark is the greatest ``review_time`` among records with a
    strictly smaller ``ingested_at``, minus three days; it does not depend on
    where batches start or end. Across batches only the frontier is kept: the
    last arrival time seen, the greatest writing time before it and the
    greatest at it. Within a batch the running maximum is found once per
    arrival time. Most records were written after every watermark of the day
    they arrived on, so only the others are matched with their own.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        base = out_dir.rstrip("/")
        self.spark = spark
        self.frontier = BatchLog(spark, f"{base}/frontier", _FRONTIER)
        self.kept = BatchLog(spark, f"{base}/kept", schemas.REVIEWS)
        self.late = BatchLog(spark, f"{base}/late", _LATE)
        self.seen = KeyedBatchLog(spark, f"{base}/seen", _SEEN, key="month")
        self.daily = BatchLog(spark, f"{base}/daily", _DAILY)

    def _previous(self, batch_id: int):
        prior = self.frontier.read_before(batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return prior[0] if prior else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev = self._previous(batch_id)
        with _persisted(batch.select(*schemas.REVIEWS.fieldNames())) as rows, _persisted(self._marks(rows, prev)) as marks:
            self._process(rows, marks, prev, batch_id)

    def _marks(self, rows: DataFrame, prev) -> DataFrame:
        """Per arrival time of a batch: the greatest writing time (``m``) and the watermark."""
        per_t = rows.groupBy("ingested_at").agg(F.max("review_time").alias("m"))
        per_t = largest_before(per_t, "ingested_at", "m", "before")
        if prev is not None and prev["frontier_at"] is not None:
            f_at = F.lit(prev["frontier_at"]).cast("timestamp")
            below_all = F.greatest(F.lit(prev["max_before"]).cast("timestamp"), F.lit(prev["max_at"]).cast("timestamp"))
            below = F.when(F.col("ingested_at") > f_at, below_all).otherwise(F.lit(prev["max_before"]).cast("timestamp"))
        else:
            below = F.lit(None).cast("timestamp")
        base = F.greatest(F.col("before"), below)
        return per_t.select("ingested_at", "m", F.timestamp_micros(F.unix_micros(base) - F.lit(LATE_AFTER_US)).alias("watermark"))

    def _split(self, rows: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """On-time records, and late records with the watermark they missed."""
        arrived = F.to_date("ingested_at").alias("arrived")
        last = marks.groupBy(arrived).agg(F.max("watermark").alias("last"))
        dated = rows.select("*", arrived).join(F.broadcast(last), "arrived")
        clear = F.coalesce(F.col("last").isNull() | (F.col("review_time") >= F.col("last")), F.lit(False))
        others = dated.where(~clear).join(marks.select("ingested_at", "watermark"), "ingested_at")
        is_late = F.col("watermark").isNotNull() & (F.col("review_time") < F.col("watermark"))
        on_time = dated.where(clear).select(*rows.columns).unionByName(others.where(~is_late).select(*rows.columns))
        return on_time, others.where(is_late).select(*_LATE.fieldNames())

    def _process(self, rows: DataFrame, marks: DataFrame, prev, batch_id: int) -> None:
        """Write on-time records (main output), late records (side output),
        the day counts of on-time records and the new frontier."""
        frontier = self._next_frontier(marks, prev)
        on_time, late = self._split(rows, marks)
        self.late.write(late, batch_id)
        self.kept.write(on_time, batch_id)
        grouped = on_time.groupBy("review_id", utc_day("review_time").alias("day")).agg(F.count("*").alias("n"))
        with _persisted(grouped.withColumn("month", F.trunc("day", "month"))) as per_review:
            self._count_days(per_review, batch_id)
        self.frontier.write(self.spark.createDataFrame(frontier, _FRONTIER), batch_id)

    def _count_days(self, per_review: DataFrame, batch_id: int) -> None:
        """Write each day's new reviews and rows from the rows (``n``) per review and day of writing."""
        # Earlier reviews are read only for the months this batch touches.
        months_here = [r[0] for r in per_review.select("month").distinct().collect()]
        earlier = self.seen.read_before(batch_id, months_here).select("review_id", "day")
        with _persisted(per_review.join(earlier, ["review_id", "day"], "left_anti").select("review_id", "day", "month")) as fresh:
            self.seen.write(fresh, batch_id)
            per_day_rows = per_review.groupBy("day").agg(F.sum("n").alias("d_rows"))
            per_day_new = fresh.groupBy("day").agg(F.count("*").alias("d_reviews"))
            daily = per_day_rows.join(per_day_new, "day", "left").select(
                "day", F.coalesce("d_reviews", F.lit(0)).cast("long").alias("d_reviews"), "d_rows"
            )
            self.daily.write(daily, batch_id)

    def _next_frontier(self, marks: DataFrame, prev) -> list[tuple]:
        """The frontier after a batch, as the one row to store; none before the first record."""
        top = marks.agg(F.max("ingested_at").alias("t")).first()["t"]
        if top is None:
            return [prev[:3]] if prev else []
        agg = marks.agg(
            F.max(F.when(F.col("ingested_at") < F.lit(top), F.col("m"))).alias("b"),
            F.max(F.when(F.col("ingested_at") == F.lit(top), F.col("m"))).alias("a"),
        ).first()
        max_before, max_at = agg["b"], agg["a"]
        if prev is not None and prev["frontier_at"] is not None:
            if prev["frontier_at"] == top:
                max_at = _max(max_at, prev["max_at"])
                max_before = _max(max_before, prev["max_before"])
            else:
                max_before = _max(max_before, prev["max_before"], prev["max_at"])
        return [(top, max_before, max_at)]

    def late_rows(self) -> DataFrame:
        """Records that arrived behind the watermark, with the watermark they missed."""
        return self.late.read().select(*_LATE.fieldNames())

    def on_time_rows(self) -> DataFrame:
        """Records that arrived in time, all columns."""
        return self.kept.read().select(*schemas.REVIEWS.fieldNames())

    def daily_counts(self) -> DataFrame:
        """Per UTC day of writing: distinct reviews and rows among on-time records."""
        return self.daily.read().groupBy("day").agg(
            F.sum("d_reviews").cast("long").alias("n_reviews"), F.sum("d_rows").cast("long").alias("n_rows")
        )


def _max(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def start_late_reviews(stream: DataFrame, job: LateReviews, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start flagging late records and counting the rest per day."""
    return _start(stream, checkpoint, trigger, foreach_batch=job.process)


# Incremental user dictionary ---------------------------------------------------

_NEXT = T.StructType([T.StructField("next_code", T.LongType())])

_DICT = T.StructType(
    [
        T.StructField(RAW_USER, T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_ingested_at", T.TimestampType()),
    ]
)


class UserDictionary:
    """Stable user ids: a new name gets the next free code at its first complete
    record; names first seen at the same record get codes in code point order.
    Earlier codes never change."""

    def __init__(self, spark: SparkSession, out_dir: str):
        base = out_dir.rstrip("/")
        self.spark = spark
        self.log = BatchLog(spark, f"{base}/names", _DICT)
        self.counter = BatchLog(spark, f"{base}/next_code", _NEXT)

    def _next_code(self, batch_id: int) -> int:
        prior = self.counter.read_before(batch_id).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return prior[0]["next_code"] if prior else 0

    def process(self, batch: DataFrame, batch_id: int) -> None:
        kept = complete_rows(batch)
        firsts = kept.groupBy(RAW_USER).agg(F.min(F.struct("ingested_at", "review_id")).alias("_first"))
        known = self.log.read_before(batch_id)
        taken = self._next_code(batch_id)
        new = firsts.join(known.select(RAW_USER), RAW_USER, "left_anti")
        order = [F.col("_first.ingested_at").asc(), F.col("_first.review_id").asc(), F.col(RAW_USER).asc()]
        numbered = global_position(new, order, "_code", start=taken)
        self.log.write(
            numbered.select(RAW_USER, F.col("_code").cast("int").alias("user_id"), F.col("_first.ingested_at").alias("first_ingested_at")),
            batch_id,
        )
        added = numbered.count()
        self.counter.write(self.spark.createDataFrame([(taken + added,)], _NEXT), batch_id)

    def table(self) -> DataFrame:
        return self.log.read().select(*_DICT.fieldNames())


def start_user_dictionary(stream: DataFrame, job: UserDictionary, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start assigning stable user ids to new reviewer names."""
    return _start(stream, checkpoint, trigger, foreach_batch=job.process)
