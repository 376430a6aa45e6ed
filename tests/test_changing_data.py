"""Results follow the data folder, large loads are spread, and odd inputs keep their values."""

import os

from pyspark.sql import functions as F

from blendrec.operators import stats
from blendrec.plans import common, queries
from blendrec.sources import catalog
from blendrec.spec import CRITERIA


def test_results_follow_a_replaced_folder(spark, sf001, tmp_path):
    source = spark.read.parquet(os.path.join(sf001, "beer_reviews.parquet"))
    target = str(tmp_path / "beer_reviews.parquet")
    source.limit(100).write.parquet(target)
    few = queries.latest_review_versions(spark, str(tmp_path)).count(), common.prepared(spark, str(tmp_path))[0].count()
    source.write.mode("overwrite").parquet(target)
    many = queries.latest_review_versions(spark, str(tmp_path)).count(), common.prepared(spark, str(tmp_path))[0].count()
    assert few[0] <= 100 and many[0] == source.select("review_id").distinct().count()
    assert many[1] > few[1]
    assert common.prepared(spark, str(tmp_path))[0] is common.prepared(spark, str(tmp_path))[0]


def test_summaries_never_read_the_review_text(spark, sf001):
    plan = queries.monthly_review_trend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "review_id" in plan and "review_text" not in plan


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000, numPartitions=8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("t"), F.lit("2024-01-01").alias("day"))
    with catalog.session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"):
        table = catalog.create_partitioned_table(rows, "one_large_day", ["day"], str(tmp_path / "table"))
    assert len(table.inputFiles()) > 2 and table.count() == 200_000
    spark.sql("DROP TABLE one_large_day")


def test_fine_weights_still_rank(spark):
    ratings = [(1, *[1.0] * len(CRITERIA)), (2, *[5.0] * len(CRITERIA))]
    current = spark.createDataFrame(ratings, ["beer_beerid", *CRITERIA])
    ranked = stats.profile_beer_rankings(current, {"fine": {CRITERIA[0]: 1e-8}}, min_reviews=1).orderBy("position").collect()
    assert [r.beer_beerid for r in ranked] == [2, 1]
    assert stats.profile_beer_rankings(current, {}).count() == 0
