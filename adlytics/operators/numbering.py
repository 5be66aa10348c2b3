"""Consecutive row numbers in a global sort order, computed without moving
all rows to one task.

``row_number().over(Window.orderBy(...))`` sorts every row in a single
partition. Here rows are range-partitioned on the sort key, numbered inside
each partition, and shifted by the row counts of all earlier partitions; only
the per-partition counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.sources.storage import checkpointed


def number_rows(df: DataFrame, order_cols: list[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1, 2, 3, ... following ``order_cols`` ascending.

    The sort key must be unique per row (dimension members are). The ranges are
    stored once, since sampling may draw other bounds each time they are computed.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    ranged = checkpointed(ranged)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )
