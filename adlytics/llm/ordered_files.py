"""Places in a sequence that is stored over many files in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_start(stored: DataFrame, first: str, offset: str, size: str) -> DataFrame:
    """Adds ``start``, the total ``size`` of all rows before a row.

    Each file of ``stored`` holds a range of the column ``first``, in order, and
    in ``offset`` the total before the row within its file. Only a row per file
    meets in one task.
    """
    rows = stored.withColumn("_file", F.input_file_name())
    files = rows.groupBy("_file").agg(F.min(first).alias("_first"), F.min(F.col(first).isNotNull()).alias("_named"), F.sum(size).alias("_size"))
    before = Window.orderBy("_named", "_first", "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(files), "_file").withColumn("start", F.col("_before") + F.col(offset)).drop("_file", "_before")
