"""One fate for every delivered review record, so that a clean current table and its account add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendrec.operators.blend import observed_blend
from blendrec.spec import CRITERIA, ITEM, OBSERVED_BLEND, RAW_ITEM, RAW_USER

#: The first that applies: delivered before, failing a check, replaced by a later clean version, or current.
FATES = ("copy", "quarantined", "superseded", "current")


def with_fates(flagged: DataFrame) -> DataFrame:
    """Add ``fate`` to validated records (see ``quality.flag_reviews``).

    Only clean records replace earlier ones, so a faulty edit never displaces
    a good version. All windows share one shuffle by review.
    """
    version = Window.partitionBy("review_id", "ingested_at").orderBy("load_date")
    later = Window.partitionBy("review_id").orderBy(F.desc("ingested_at"), "_copy").rowsBetween(Window.unboundedPreceding, -1)
    clean = F.size("reasons") == 0
    fate = (
        F.when(F.col("_copy") > 1, "copy")
        .when(~clean, "quarantined")
        .when(F.coalesce(F.max(clean).over(later), F.lit(False)), "superseded")
        .otherwise("current")
    )
    return flagged.withColumn("_copy", F.row_number().over(version)).withColumn("fate", fate).drop("_copy")


def current_table(fated: DataFrame, beers: DataFrame, breweries: DataFrame) -> DataFrame:
    """The current records with the catalogue's names and their observed blend."""
    named = beers.select("beer_id", "beer_name", "beer_style", "brewery_id").join(breweries.select("brewery_id", "brewery_name", "country"), "brewery_id", "left")
    current = observed_blend(fated.where("fate = 'current'").withColumnRenamed(RAW_ITEM, ITEM))
    kept = ("review_id", RAW_USER, ITEM, "beer_name", "beer_style", "brewery_name", "country", "review_time", "ingested_at", *CRITERIA, OBSERVED_BLEND)
    return current.join(named, ITEM).select(*kept)


def account(fated: DataFrame) -> DataFrame:
    """Per drop day: records delivered, and how many met each fate."""
    return fated.groupBy("load_date").agg(F.count("*").alias("n_delivered"), *(F.count_if(F.col("fate") == f).alias(f"n_{f}") for f in FATES))
