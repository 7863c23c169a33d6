"""Keeping an intermediate table once for several consumers.

A kept table is written as Parquet under the cluster's checkpoint folder
(``spark.checkpoint.dir``). That cuts the lineage, survives lost executors and
lets every later read prune columns. Every kept table has an owner: the handle
returned by ``keep`` deletes it, and ``release_all`` deletes what is left of
this process's tables once their results have been used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_kept: list[Kept] = []
_local_root: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode a folder of this process stands in when it is unset. On a
    cluster no machine's own folder will do, so an unset one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local") or spark.conf.get(
        "spark.master", ""
    ).startswith("local-cluster"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that the driver and all executors share"
        )
    if not _local_root:
        _local_root.append(tempfile.mkdtemp(prefix="reelstat-"))
    return _local_root[0]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's table."""
    return f"{checkpoint_root(spark)}/reelstat/{label}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system of a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


class Kept:
    """A table kept for reuse (``df``), and how to let it go."""

    def __init__(self, df: DataFrame, path: str):
        self.df = df
        self.path = path

    def release(self) -> None:
        """Delete the folder that this run wrote."""
        if self in _kept:
            _kept.remove(self)
            fs, path = file_system(self.df.sparkSession, self.path)
            fs.delete(path, True)


def keep(df: DataFrame, label: str = "table", **options: str) -> Kept:
    """Compute ``df`` once now and return a handle whose ``df`` reads the result.

    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**options).parquet(path)
    kept = Kept(spark.read.schema(df.schema).parquet(path), path)
    _kept.append(kept)
    return kept


def release_all() -> None:
    """Delete every table that this process still keeps; results that read them end with it."""
    for kept in list(_kept):
        kept.release()
