"""Rating summaries over current reviews: per beer, style, brewery, reviewer and month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendrec.functions import is_given, utc_month, weighted_sum
from blendrec.operators.ordering import global_position
from blendrec.spec import CRITERIA, DEFAULT_WEIGHTS, RAW_ITEM, RAW_USER

SHORT = {c: c.replace("review_", "") for c in CRITERIA}


def _blend(weights: Mapping[str, float] = DEFAULT_WEIGHTS):
    return weighted_sum(weights)


# Blends are ranked on an order-independent key: each review's blend in
# millionths, or finer where the weights are, rounded to an integer and summed exactly, divided once by the
# count. Means that are equal in exact arithmetic get bit-identical keys
# whatever the summation order or partitioning, so ties fall to the stated
# tie-breaks instead of rounding noise.
BLEND_KEY_SCALE = 1_000_000
# Finer parts would overflow the sums of very large tables.
FINEST_KEY_SCALE = 10**11


def blend_key_scale(weights: Mapping[str, float]) -> int:
    """Parts of one in which every half-step rating's share of a blend is whole."""
    decimals = max((-Decimal(repr(float(w))).as_tuple().exponent for w in weights.values()), default=0)
    return min(max(BLEND_KEY_SCALE, 10 ** (decimals + 1)), FINEST_KEY_SCALE)


def blend_rank_key(weights: Mapping[str, float] = DEFAULT_WEIGHTS):
    """Aggregate expression: the mean blend as an exact ratio of integers, rounded once."""
    units = F.round(weighted_sum(weights) * F.lit(float(blend_key_scale(weights)))).cast("long")
    return F.sum(units).cast("double") / F.count("*").cast("double")


def beer_rating_summary(current: DataFrame) -> DataFrame:
    """Per beer: reviews, distinct reviewers, mean of each criterion and mean blend."""
    return current.groupBy(RAW_ITEM).agg(
        F.count("*").alias("n_reviews"),
        F.countDistinct(RAW_USER).alias("n_reviewers"),
        *[F.avg(c).alias(f"mean_{SHORT[c]}") for c in CRITERIA],
        F.avg(_blend()).alias("mean_blend"),
    )


def style_rating_summary(current: DataFrame) -> DataFrame:
    """Per style: reviews, distinct beers, mean overall, mean blend and mean strength."""
    return current.groupBy("beer_style").agg(
        F.count("*").alias("n_reviews"),
        F.countDistinct(RAW_ITEM).alias("n_beers"),
        F.avg("review_overall").alias("mean_overall"),
        F.avg(_blend()).alias("mean_blend"),
        F.avg("beer_abv").alias("mean_abv"),
    )


def brewery_leaderboard(current: DataFrame, breweries: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Breweries with at least ``min_reviews`` current reviews ranked by mean blend.

    Ties go to more reviews, then the smaller id, so ranks are 1..k. The rank
    is a distributed global position, not a window over one partition.
    """
    stats = (
        current.groupBy("brewery_id")
        .agg(F.count("*").alias("n_reviews"), F.avg(_blend()).alias("mean_blend"), blend_rank_key().alias("_key"))
        .where(F.col("n_reviews") >= F.lit(min_reviews))
    )
    names = breweries.select("brewery_id", "brewery_name")
    named = stats.join(names, "brewery_id", "left")
    order = [F.col("_key").desc(), F.col("n_reviews").desc(), F.col("brewery_id").asc()]
    ranked = global_position(named, order, "rank")
    return ranked.select("brewery_id", "brewery_name", "n_reviews", "mean_blend", F.col("rank").cast("int"))


def reviewer_activity(latest: DataFrame) -> DataFrame:
    """Per exact reviewer name: reviews, beers, first and last review time, mean overall."""
    overall = F.when(is_given("review_overall"), F.col("review_overall"))
    return (
        latest.where(F.col(RAW_USER).isNotNull())
        .groupBy(RAW_USER)
        .agg(
            F.count("*").alias("n_reviews"),
            F.countDistinct(RAW_ITEM).alias("n_beers"),
            F.min("review_time").alias("first_review_time"),
            F.max("review_time").alias("last_review_time"),
            F.avg(overall).alias("mean_overall"),
        )
    )


def monthly_review_trend(current: DataFrame) -> DataFrame:
    """Per UTC calendar month of writing: reviews, distinct reviewers, mean overall."""
    return current.groupBy(utc_month("review_time").alias("month")).agg(
        F.count("*").alias("n_reviews"),
        F.countDistinct(RAW_USER).alias("n_reviewers"),
        F.avg("review_overall").alias("mean_overall"),
    )


def rating_distribution(latest: DataFrame, criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """How often each present value of each criterion occurs, and its share of that criterion."""
    long = latest.select(*criteria).unpivot([], list(criteria), "criterion", "rating")
    counts = long.where(is_given("rating")).groupBy("criterion", "rating").agg(F.count("*").alias("n"))
    # After aggregation there are only a handful of rows per criterion.
    total = F.sum("n").over(Window.partitionBy("criterion"))
    return counts.select("criterion", "rating", "n", (F.col("n") / total).alias("share"))


def criteria_correlation(current: DataFrame, criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """Sample Pearson correlation of every pair of criteria; null when either column is constant."""
    pairs = [(a, b) for i, a in enumerate(criteria) for b in criteria[i + 1:]]
    aggs = [F.count("*").alias("n")]
    for i, (a, b) in enumerate(pairs):
        aggs += [
            F.corr(a, b).alias(f"c{i}"),
            F.var_samp(a).alias(f"va{i}"),
            F.var_samp(b).alias(f"vb{i}"),
        ]
    row = current.agg(*aggs)
    entries = [
        F.struct(
            F.lit(a).alias("criterion_a"),
            F.lit(b).alias("criterion_b"),
            F.when((F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0), F.col(f"c{i}")).alias("pearson"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return row.select("n", F.explode(F.array(*entries)).alias("p")).select(
        "p.criterion_a", "p.criterion_b", "n", "p.pearson"
    )


def top_beers_per_style(current: DataFrame, k: int = 10, min_reviews: int = 10) -> DataFrame:
    """Per style text, the ``k`` beers with the best mean blend among those with enough reviews."""
    stats = (
        current.groupBy("beer_style", RAW_ITEM)
        .agg(F.count("*").alias("n_reviews"), F.avg(_blend()).alias("mean_blend"), blend_rank_key().alias("_key"))
        .where(F.col("n_reviews") >= F.lit(min_reviews))
    )
    w = Window.partitionBy("beer_style").orderBy(F.col("_key").desc(), F.col("n_reviews").desc(), F.col(RAW_ITEM).asc())
    return (
        stats.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(k))
        .select("beer_style", F.col("position").cast("int"), RAW_ITEM, "n_reviews", "mean_blend")
    )


def profile_beer_rankings(current: DataFrame, presets: Mapping[str, Mapping[str, float]], k: int = 10, min_reviews: int = 10) -> DataFrame:
    """For each preset, the ``k`` beers with the best mean blend among beers with enough reviews.

    All presets are blended in one scan: one mean-blend column per preset,
    then unpivoted to (profile, beer) rows and ranked per profile.
    """
    names = sorted(presets)
    if not names:
        none = current.where("false")
        return none.select(F.lit("").alias("profile_name"), F.lit(0).alias("position"), F.col(RAW_ITEM).alias("beer_beerid"), F.lit(0.0).alias("mean_blend"))
    aggs = [F.count("*").alias("n_reviews")]
    aggs += [F.avg(weighted_sum(presets[p])).alias(f"_b{i}") for i, p in enumerate(names)]
    aggs += [blend_rank_key(presets[p]).alias(f"_k{i}") for i, p in enumerate(names)]
    stats = current.groupBy(RAW_ITEM).agg(*aggs).where(F.col("n_reviews") >= F.lit(min_reviews))
    entries = F.array(
        *[
            F.struct(F.lit(p).alias("profile_name"), F.col(f"_b{i}").alias("mean_blend"), F.col(f"_k{i}").alias("key"))
            for i, p in enumerate(names)
        ]
    )
    long = stats.select(RAW_ITEM, "n_reviews", F.explode(entries).alias("e")).select(
        "e.profile_name", RAW_ITEM, "n_reviews", "e.mean_blend", F.col("e.key").alias("_key")
    )
    w = Window.partitionBy("profile_name").orderBy(F.col("_key").desc(), F.col("n_reviews").desc(), F.col(RAW_ITEM).asc())
    return (
        long.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(k))
        .select("profile_name", F.col("position").cast("int"), F.col(RAW_ITEM).alias("beer_beerid"), "mean_blend")
    )


def interaction_matrix_stats(prepared: DataFrame, user: str = "user_id", item: str = "beer_id") -> DataFrame:
    """Rows, distinct users, beers and pairs, density, and the heaviest user and beer.

    Pairs are counted once, then per-user and per-beer totals are derived from
    the pair counts; the three levels are combined by one global aggregate
    over their union, so no join of single-row results is needed.
    """
    pairs = prepared.groupBy(user, item).agg(F.count("*").alias("c"))
    per_user = pairs.groupBy(user).agg(F.sum("c").alias("c")).select(F.lit("user").alias("kind"), "c")
    per_item = pairs.groupBy(item).agg(F.sum("c").alias("c")).select(F.lit("item").alias("kind"), "c")
    levels = pairs.select(F.lit("pair").alias("kind"), "c").unionByName(per_user).unionByName(per_item)

    def on(kind, expr):
        return F.when(F.col("kind") == kind, expr)

    out = levels.agg(
        F.coalesce(F.sum(on("pair", F.col("c"))), F.lit(0)).cast("long").alias("n_rows"),
        F.count(on("user", F.lit(1))).alias("n_users"),
        F.count(on("item", F.lit(1))).alias("n_beers"),
        F.count(on("pair", F.lit(1))).alias("n_pairs"),
        F.max(on("user", F.col("c"))).alias("max_user_rows"),
        F.max(on("item", F.col("c"))).alias("max_beer_rows"),
    )
    density = F.try_divide(F.col("n_pairs").cast("double"), F.col("n_users").cast("double") * F.col("n_beers").cast("double"))
    return out.select("n_rows", "n_users", "n_beers", "n_pairs", density.alias("density"), "max_user_rows", "max_beer_rows")
