"""Where jobs keep intermediate and output data.

Jobs never pick a machine-local folder themselves: everything they write
goes under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the one set with ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import gc
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster it must be configured. A local session without one (all
    executors on this machine) gets a fresh scratch folder of its own.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not configured:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/blendrec/{name}-{uuid.uuid4().hex[:12]}"


def free_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and cached blocks of tables that are no longer in use.

    It does so when the driver's memory is tidied up, which may otherwise
    take longer than the disks last.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; it appears at once or not at all, and must not exist yet."""
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, False).close()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in ascending order."""
    fs, hpath = _file_system(spark, pattern)
    return sorted(f.getPath().toString() for f in fs.globStatus(hpath) or [])


def folder_state(spark: SparkSession, path: str) -> str:
    """The names, sizes and modification times of a dataset's files, as one text."""
    fs, hpath = _file_system(spark, path)
    return re.sub(r"access_time=\d+", "", " ".join(f.toString() for f in fs.listStatus(hpath)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)
