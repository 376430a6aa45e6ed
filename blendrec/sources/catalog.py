"""Catalog tables partitioned by column values, with per-partition overwrite."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set one session setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring rows of a partition together, in as many tasks as its size asks for.

    Small partitions then get one file per write instead of one from every
    task, and a large one is written by several tasks.
    """
    return df.hint("rebalance", *[F.col(f"`{c}`") for c in partition_by])


def create_partitioned_table(df: DataFrame, name: str, partition_by: Sequence[str], path: str | None = None) -> DataFrame:
    """(Re)create catalog table ``name`` from ``df``, one partition per value of the
    partition columns, and return the table as read from the catalog."""
    writer = clustered(df, partition_by).write.mode("overwrite").format("parquet").partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def create_empty_partitioned_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: Sequence[str], path: str) -> None:
    """Create an empty Parquet catalog table at ``path``, partitioned by the given columns."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace exactly the partitions of ``name`` that ``df`` has rows for.

    Other partitions are left as they are, so rerunning a load of the same
    day replaces that day again instead of adding to it. Columns are matched
    to the table by name, and the session's overwrite mode is restored after.
    """
    spark = df.sparkSession
    table = spark.table(name)
    cols = table.columns
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    rows = df.select(*cols)
    if parts:
        rows = clustered(rows, parts)
    with session_conf(spark, OVERWRITE_MODE, "dynamic"):
        rows.write.insertInto(name, overwrite=True)
