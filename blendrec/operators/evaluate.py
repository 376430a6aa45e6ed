"""How good and how varied the rankings are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendrec.operators.ordering import global_position
from blendrec.spec import ITEM, OBSERVED_BLEND, PREDICTED_BLEND, USER


def ndcg_at_k(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per user with at least two distinct scored beers: NDCG@k of the ranking by
    predicted blend, with each beer's observed blend (mean over repeats) as gain.

    Both the predicted and the ideal top k are ``row_number() <= k`` windows,
    so each user ships at most k rows per task before the shuffle.
    """
    pairs = scored.groupBy(USER, ITEM).agg(
        F.max(PREDICTED_BLEND).alias("p"), F.avg(OBSERVED_BLEND).alias("g")
    )
    sizes = pairs.groupBy(USER).agg(F.count("*").alias("n")).where(F.col("n") >= 2)

    def dcg(order_col: str, name: str) -> DataFrame:
        w = Window.partitionBy(USER).orderBy(F.col(order_col).desc(), F.col(ITEM).asc())
        top = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.lit(k))
        return top.groupBy(USER).agg(F.sum(F.col("g") / F.log2(F.col("_r") + F.lit(1))).alias(name))

    joined = sizes.join(dcg("p", "dcg"), USER).join(dcg("g", "idcg"), USER)
    return joined.select(
        USER, "n", F.when(F.col("idcg") != 0, F.col("dcg") / F.col("idcg")).alias(f"ndcg_at_{k}")
    )


def coverage(recommended: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row on how much of the catalogue the lists reach and how concentrated they are.

    ``recommended`` holds (user, beer) list entries and ``catalogue`` the beers
    that could have been recommended. The Gini coefficient of per-beer counts
    (zeros included) uses a distributed global order of the counts; users and
    beers are combined by one aggregate over their union.
    """
    per_beer = recommended.groupBy(ITEM).agg(F.count("*").alias("c"))
    counts = catalogue.select(ITEM).distinct().join(per_beer, ITEM, "left").select(
        ITEM, F.coalesce(F.col("c"), F.lit(0)).cast("long").alias("c")
    )
    ranked = global_position(counts, [F.col("c").asc(), F.col(ITEM).asc()], "i")
    beers = ranked.select(F.lit("beer").alias("kind"), "c", "i")
    users = recommended.select(USER).distinct().select(
        F.lit("user").alias("kind"), F.lit(None).cast("long").alias("c"), F.lit(None).cast("long").alias("i")
    )
    beer = F.col("kind") == "beer"
    totals = beers.unionByName(users).agg(
        F.count(F.when(F.col("kind") == "user", 1)).alias("n_users"),
        F.count(F.when(beer, 1)).alias("n_beers"),
        F.count(F.when(beer & (F.col("c") > 0), 1)).alias("n_recommended_beers"),
        F.coalesce(F.sum(F.when(beer, F.col("c"))), F.lit(0)).cast("long").alias("n_slots"),
        F.max(F.when(beer, F.col("c"))).alias("_max"),
        F.sum(F.when(beer, F.col("i") * F.col("c"))).alias("_ic"),
    )
    n = F.col("n_beers").cast("double")
    slots = F.col("n_slots").cast("double")
    gini = F.when(slots > 0, F.lit(2.0) * F.col("_ic") / (n * slots) - (n + F.lit(1.0)) / n)
    return totals.select(
        "n_users",
        "n_beers",
        "n_recommended_beers",
        "n_slots",
        F.try_divide("n_recommended_beers", n).alias("coverage"),
        F.when(slots > 0, F.col("_max") / slots).alias("top_beer_share"),
        gini.alias("gini"),
    )


# Reviewer activity bands by number of training ratings: lower bounds, in order.
ACTIVITY_BANDS = ((1, "1-4"), (5, "5-19"), (20, "20-99"), (100, "100+"))


def rmse_by_activity(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Held-out blend error per reviewer activity band (training ratings per user).

    Per-user training counts are one small aggregate joined to the scored
    rows; each band reports its users, rows and the RMSE of the predicted
    against the observed blend.
    """
    activity = training.groupBy(USER).agg(F.count("*").alias("_n_train"))
    band = F.lit(None).cast("string")
    for low, name in ACTIVITY_BANDS:
        band = F.when(F.col("_n_train") >= F.lit(low), F.lit(name)).otherwise(band)
    err = F.col(PREDICTED_BLEND) - F.col(OBSERVED_BLEND)
    return (
        scored.join(activity, USER)
        .withColumn("activity", band)
        .groupBy("activity")
        .agg(
            F.countDistinct(USER).alias("n_users"),
            F.count("*").alias("n_rows"),
            F.sqrt(F.avg(err * err)).alias("rmse_blend"),
        )
    )
