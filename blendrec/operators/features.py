"""What was known about a review's beer and reviewer when it was written.

Training rows for a ranking model must not see the future, and a review is
only known once it is delivered. So each delivered version counts from its
own delivery until that of the next version of the same review.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendrec import session
from blendrec.functions import all_given
from blendrec.operators.blend import observed_blend
from blendrec.spec import CRITERIA, OBSERVED_BLEND, RAW_ITEM, RAW_USER

#: The columns whose earlier reviews are counted and averaged, by feature.
GROUPS = {"beer": (RAW_ITEM,), "reviewer": (RAW_USER,), "reviewer_style": (RAW_USER, "beer_style")}
#: A beer or reviewer with more versions than this is counted in several tasks, one per period.
VERSIONS_PER_TASK = 100_000
_PERIOD_SECONDS = 30 * 86_400
# Blends are summed exactly, so a version that is replaced leaves no trace.
_EXACT = "decimal(38,12)"


def _versions(reviews: DataFrame) -> DataFrame:
    """Complete versions with their blend, when they were replaced, and ``own``: the version of the same review that was known when it was written.

    An edit can move a review to a time after its first delivery; only then
    is there an ``own`` one. A copy is replaced by the next copy at once, and
    so never counts twice.
    """
    in_order = Window.partitionBy("review_id").orderBy("ingested_at")
    every = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.struct("ingested_at", "complete", RAW_USER, RAW_ITEM, "beer_style", OBSERVED_BLEND)
    complete = reviews.withColumn("complete", all_given(CRITERIA, other=(RAW_USER,)))
    return (
        observed_blend(complete)
        .withColumn("replaced_at", F.lead("ingested_at").over(in_order))
        .withColumn("_written", F.last("review_time").over(every))
        .withColumn("own", F.max(F.when(F.col("ingested_at") < F.col("_written"), known)).over(every))
        .where("complete")
        .select("review_id", RAW_USER, RAW_ITEM, "beer_style", "review_time", "ingested_at", "replaced_at", "own", OBSERVED_BLEND)
    )


def _period(instant: str | Column) -> Column:
    return F.floor(F.unix_seconds(instant) / _PERIOD_SECONDS)


def _moments(rows: DataFrame) -> DataFrame:
    """An entry for each instant of a version's period at which it changes the sums of its group or, as ``asked``, needs them."""
    blend, replaced = F.col(OBSERVED_BLEND).cast(_EXACT), F.col("replaced_at")

    def step(at: Column, n: int, total: Column, asked: bool = False) -> Column:
        return F.struct(at.alias("at"), F.lit(n).alias("n"), total.cast(_EXACT).alias("total"), F.lit(asked).alias("asked"))

    steps = F.array(
        step(F.col("ingested_at"), 1, blend),
        step(replaced, -1, -blend),
        step(F.when(replaced.isNull(), F.col("review_time")), 0, F.lit(0), asked=True),
    )
    every = rows.withColumn("_s", F.explode(steps)).select("group", "period", "busy", "review_id", "own_blend", "_s.*")
    return every.where(F.col("at").isNotNull() & (F.col("busy").isNull() | (_period("at") == F.col("period"))))


def _known(versions: DataFrame, columns: tuple[str, ...], most: int) -> DataFrame:
    """(review_id, n, mean) of what was known about the group of each review, which are the reviews with the same ``columns``.

    The versions are dealt out by group, and those of a group with more than
    ``most`` by period, too. What came before a period is added to its sums.
    """
    own = F.col("own")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(own[c]) for c in columns))
    rows = versions.select(
        F.struct(*columns).alias("group"), "review_id", "review_time", "ingested_at", "replaced_at", OBSERVED_BLEND,
        F.when(own["complete"] & same, own[OBSERVED_BLEND]).alias("own_blend"),
    )
    busy = rows.groupBy("group").agg(F.count("*").alias("_n")).where(F.col("_n") > most).select("group", F.lit(True).alias("busy"))
    asked_at = F.when(F.col("replaced_at").isNull(), F.col("review_time"))
    touched = F.array_distinct(F.array_compact(F.array(_period("ingested_at"), _period("replaced_at"), _period(asked_at))))
    whole = F.array(F.lit(0).cast("long"))
    rows = rows.join(F.broadcast(busy), "group", "left").withColumn("period", F.explode(F.when(F.col("busy"), touched).otherwise(whole)))

    # At most one row per busy group and period.
    earlier = Window.partitionBy("group").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    before = _moments(rows.where("busy")).groupBy("group", "period").agg(F.sum("n").alias("_n"), F.sum("total").alias("_total")).select(
        "group", "period", F.sum("_n").over(earlier).alias("n_before"), F.sum("_total").over(earlier).alias("total_before")
    )
    # At the same instant, a review is written before others are delivered.
    so_far = Window.partitionBy("group", "period").orderBy("at", F.col("asked").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Dealt out as versions, which are fewer than their moments.
    within = _moments(rows.repartition("group", "period")).withColumn("n", F.sum("n").over(so_far)).withColumn("total", F.sum("total").over(so_far))
    asked = within.where("asked").join(F.broadcast(before), ["group", "period"], "left")
    nothing = F.lit(0).cast(_EXACT)
    n = F.col("n") + F.coalesce("n_before", F.lit(0)) - F.col("own_blend").isNotNull().cast("int")
    total = F.col("total") + F.coalesce("total_before", nothing) - F.coalesce(F.col("own_blend").cast(_EXACT), nothing)
    return asked.select("review_id", n.alias("n"), F.when(n > 0, total.cast("double") / n).alias("mean"))


def known_when_written(reviews: DataFrame, most: int = VERSIONS_PER_TASK) -> DataFrame:
    """One row per review whose latest version is complete, with counts and mean blends of what was known at its ``review_time``.

    Known are the other reviews delivered before that instant, each as its
    newest version stood then, if that has a name and all five ratings. The
    mean of no reviews is null. Repeated rows change nothing.

    The counts are running sums over time. Those of a beer or reviewer with
    more than ``most`` versions are made period by period, so that no task
    has to read everything about a popular one.
    """
    spark = reviews.sparkSession
    session.shared_dir(spark)
    columns = ["review_id", RAW_USER, RAW_ITEM, "beer_style", "review_time", "ingested_at", *CRITERIA]
    versions = _versions(reviews.select(*columns)).checkpoint()
    known = reduce(DataFrame.unionByName, (_known(versions, cs, most).withColumn("feature", F.lit(f)) for f, cs in GROUPS.items()))
    features = known.groupBy("review_id").agg(*(
        F.max(F.when(F.col("feature") == f, F.col(value))).alias(f"{value}_{f}") for f in GROUPS for value in ("n", "mean")
    ))
    latest = versions.where("replaced_at IS NULL").select("review_id", RAW_USER, RAW_ITEM, "review_time", OBSERVED_BLEND)
    return latest.join(features, "review_id").select(
        "review_id", RAW_USER, RAW_ITEM, "review_time", *(f"{value}_{f}" for f in GROUPS for value in ("n", "mean")), OBSERVED_BLEND
    )
