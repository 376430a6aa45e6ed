"""Global positions and running values in a total order without funnelling rows through one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blendrec import session


def _in_ranges(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Add the range that each row falls in (``_part``) and an ascending number (``_mid``), checkpointed."""
    spark = df.sparkSession
    session.shared_dir(spark)
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )


def global_position(df: DataFrame, order: Sequence[Column], name: str, start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's position in ``order`` (a total order), counting from ``start``.

    Rows are range partitioned on the order and sorted within partitions; the
    position is the row's index inside its partition plus the sizes of all
    earlier partitions. The partitioned rows are checkpointed to the shared
    folder first, so the count and the numbering see the same boundaries even
    when a task is retried on another executor.
    """
    cols = df.columns
    parts = _in_ranges(df, order, num_partitions)
    # One row per non-empty partition: the lookup is bounded by n rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("_part")
        .agg(F.count("*").alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return parts.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + local + F.lit(start)).alias(name)
    )


def largest_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows before each one in ``order``, whose values are unique.

    Each range of rows is one window; what came before it is looked up among
    one row per range.
    """
    cols = df.columns
    parts = _in_ranges(df, [F.col(order).asc()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.groupBy("_part").agg(F.max(value).alias("_max")).select("_part", F.max("_max").over(before).alias("_earlier"))
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    own = parts.withColumn("_own", F.max(value).over(inside))
    return own.join(F.broadcast(earlier), "_part").select(*cols, F.greatest("_own", "_earlier").alias(name))
