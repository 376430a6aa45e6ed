"""Per-micro-batch outputs that a replayed batch replaces instead of repeating.

``foreachBatch`` may run a batch again after a failure. Each batch writes
into its own ``batch_id=<n>`` folder with overwrite, and derives its results
only from the batch itself and from folders of earlier batches, so a replay
produces and replaces exactly the same output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendrec import session


class BatchLog:
    """Per-batch output folders ``batch_id=<n>``, optionally partitioned inside."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def committed(self, batch_id: int) -> bool:
        return session.path_exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Every committed batch's rows, with a ``batch_id`` column."""
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if not session.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def read_before(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col("batch_id") < F.lit(batch_id))


class KeyedBatchLog:
    """Per-batch outputs laid out ``<key>=<value>/batch_id=<n>``.

    For logs that are read back by key (a month, a bucket) rather than whole:
    a reader lists only the folders of the keys it asks for, so the cost does
    not grow with the number of batches that touched other keys. A batch's
    rows are written in one job that replaces exactly its own
    (key, batch) folders, so a replay replaces rather than adds.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.select(*self.schema.fieldNames())
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.key, "batch_id")
            .parquet(self.path)
        )

    def read_before(self, batch_id: int, keys: Sequence) -> DataFrame:
        """Rows of earlier batches for the given key values."""
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        folders = [f"{self.path}/{self.key}={k}" for k in keys]
        present = [f for f in folders if session.path_exists(self.spark, f)]
        if not present:
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).option("basePath", self.path).parquet(*present)
        return rows.where(F.col("batch_id") < F.lit(batch_id))
