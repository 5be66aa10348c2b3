"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage of what is built on it, so a lost executor
costs a read of the table and not a rerun of the steps before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; where that is unset, the
    session's checkpoint folder or else its warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {x.lower() for x in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def new_path(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Staged:
    """Writes tables below one new folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_path(spark, name)
        self.made: list[str] = []

    def keep(self, frame: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.made)}"
        frame.write.parquet(path)
        self.made.append(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop_before(self, newest: int) -> None:
        """Removes all tables but the ``newest`` last ones."""
        for path in self.made[: len(self.made) - newest]:
            remove(self.spark, path)


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that this run has written."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
