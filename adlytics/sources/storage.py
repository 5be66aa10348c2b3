"""Where jobs keep stored tables, and how a set of tables is replaced at once.

Stored state lives under the shared folder the cluster names in
``spark.checkpoint.dir``. On a local session with no such setting a private
folder is created, since there the local disk is the shared disk; on a
cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlytics-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for tables that later sessions find again. It is the one that
    ``spark.checkpoint.dir`` names; a session's own work folder lies below it."""
    own = work_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own.rsplit("/", 1)[0]).rstrip("/")


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present content of files and folders: another one as soon as
    a file is added, removed or written again."""
    found = []
    for path in paths:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = target.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(target, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file system that ``path`` belongs to has it. A failed look-up
    raises; it never counts as absence."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work folder for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def new_version_id() -> str:
    """Sortable identifier of one refresh of a set of stored tables."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Point readers of ``root`` at ``version``.

    Each refresh writes its tables under ``root/versions/<version>`` and then
    appends one pointer row; readers take the newest pointer, so a refresh
    that stops half way leaves the previous version in place.
    """
    (
        spark.createDataFrame([(version,)], "version string")
        .withColumn("published_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{root}/_published")
    )


def current_version(spark: SparkSession, root: str) -> str:
    """The newest published version under ``root``."""
    rows = spark.read.parquet(f"{root}/_published").agg(F.max("version").alias("v")).collect()
    if not rows or rows[0]["v"] is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return rows[0]["v"]


def version_path(root: str, version: str, table: str) -> str:
    return f"{root}/versions/{version}/{table}"


class Scratch:
    """Columnar intermediate tables of one run, below a new folder of the work
    folder. Each cuts the lineage of what is built on it."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_run_dir(spark, f"scratch-{purpose}")
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.tables}"
        self.tables += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the tables, once nothing reads them any more."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared work folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
