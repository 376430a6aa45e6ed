"""CSV, published datasets and partitioned catalog tables read back exactly."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendrec import tables
from blendrec.plans import storage
from blendrec.sources import catalog

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("n", T.LongType()),
    ]
)

# Made-up values for the test: separators, quotes, line breaks, padding,
# non-ASCII letters, emoji, empty text, nulls, NaN and awkward doubles.
ROWS = [
    ("a,b", 0.1 + 0.2, dt.datetime(2020, 1, 2, 3, 4, 5, 123456), dt.date(2020, 1, 2), 1),
    ('say "hi", then go', float("nan"), dt.datetime(2021, 6, 30, 23, 59, 59), dt.date(2021, 6, 30), 2),
    ("line\nbreak", 1e-300, None, None, None),
    ("  padded  ", -0.0, dt.datetime(2019, 12, 31, 0, 0, 0), dt.date(2019, 12, 31), 3),
    ("Zoë Ø Пиво 🍺", 4.5, dt.datetime(2018, 1, 1, 0, 0, 1), dt.date(2018, 1, 1), 4),
    ("", 2.0, dt.datetime(2018, 1, 1, 0, 0, 1), dt.date(2018, 1, 1), 5),
    (None, None, None, None, 6),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[4] or 0)


def test_partition_overwrite_replaces_only_present_days(spark, tmp_path):
    before = spark.conf.get(catalog.OVERWRITE_MODE)
    day1, day2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    df = spark.createDataFrame([(1, day1), (2, day1), (3, day2)], "id long, load_date date")
    catalog.create_partitioned_table(df, "t_days", ["load_date"], os.path.join(tmp_path, "t_days"))
    catalog.overwrite_partitions(spark.createDataFrame([(9, day1)], "id long, load_date date"), "t_days")
    catalog.overwrite_partitions(spark.createDataFrame([(9, day1)], "id long, load_date date"), "t_days")
    got = sorted(tuple(r) for r in spark.table("t_days").collect())
    assert got == [(3, day2), (9, day1)]
    assert spark.conf.get(catalog.OVERWRITE_MODE) == before
    assert spark.table("t_days").where(F.col("load_date") == day2).count() == 1


def test_ten_daily_loads_equal_one_backfill(spark, sf001, tmp_path):
    complete = storage.complete_reviews(tables.reviews(spark, sf001))
    days = [r[0] for r in complete.groupBy("load_date").count().orderBy(F.col("count").desc(), "load_date").limit(10).collect()]
    drops = complete.where(F.col("load_date").isin(days))
    for name in ("t_loop", "t_backfill"):
        catalog.create_empty_partitioned_table(spark, name, complete.schema, ["load_date"], os.path.join(tmp_path, name))
    storage.load_by_day(drops, "t_loop")
    storage.load_by_day(drops.where(F.col("load_date") == days[3]), "t_loop")
    catalog.overwrite_partitions(drops, "t_backfill")
    loop, backfill = (sorted(map(str, spark.table(t).collect())) for t in ("t_loop", "t_backfill"))
    assert loop == backfill and len(loop) == drops.count()
