"""Stored star schema: Parquet tables under one root, replaced as a set.

Each refresh writes all five tables into a new version folder and then
publishes that version; readers always see one complete version. Facts are
split by report month (``report_month``) so date-filtered reads prune whole
folders, and are sorted by date inside each file so Parquet statistics prune
row groups too.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.operators.warehouse import (
    AD_DETAIL_COLUMNS,
    SALES_DETAIL_COLUMNS,
    DIM_CAMPAIGN_COLUMNS,
    DIM_CHANNEL_COLUMNS,
    DIM_DATE_COLUMNS,
    FACT_CAMPAIGN_COLUMNS,
    FACT_SALES_COLUMNS,
    MONTH_PARTITION,
    TABLES,
    Warehouse,
)
from adlytics.sources.storage import current_version, new_version_id, publish_version, version_path

_COLUMNS = {
    "dim_date": DIM_DATE_COLUMNS,
    "dim_campaign": DIM_CAMPAIGN_COLUMNS,
    "dim_channel": DIM_CHANNEL_COLUMNS,
    "fact_campaign_performance": FACT_CAMPAIGN_COLUMNS,
    "fact_sales": FACT_SALES_COLUMNS,
}


def write_table(df, path: str) -> None:
    """Replace one stored table."""
    df.write.mode("overwrite").parquet(path)


def write_fact(df, path: str) -> None:
    """Store a fact split by report month, date-sorted within each file.

    Each task that keyed facts writes its own into the folders of their months.
    So facts are not shuffled once more, and a month (or day) holding a large
    share of the rows is written by many tasks and cannot stall the write.
    """
    (
        df.withColumn(MONTH_PARTITION, F.trunc("date_id", "month"))
        .sortWithinPartitions(MONTH_PARTITION, "date_id")
        .write.mode("overwrite")
        .partitionBy(MONTH_PARTITION)
        .parquet(path)
    )


def write_warehouse(wh: Warehouse, root: str) -> str:
    """Write all five tables as a new version under ``root`` and publish it.
    Returns the version id."""
    version, schemas = new_version_id(), []
    for name in TABLES:
        path = version_path(root, version, name)
        df = wh.table(name)
        schemas.append((name, df.schema.json()))
        if name.startswith("fact_"):
            write_fact(df, path)
        else:
            write_table(df, path)
    # a table without rows may have no file to read its columns from
    wh.spark.createDataFrame(schemas, "name string, fields string").coalesce(1).write.parquet(version_path(root, version, "_schemas"))
    publish_version(wh.spark, root, version)
    return version


def read_warehouse(spark: SparkSession, root: str, version: str | None = None) -> Warehouse:
    """Load the published (or a given) version of the stored warehouse,
    failing early when a table is missing."""
    version = version or current_version(spark, root)
    schemas = {r.name: T.StructType.fromJson(json.loads(r.fields)) for r in spark.read.parquet(version_path(root, version, "_schemas")).collect()}
    for name in schemas:
        if name.startswith("fact_"):
            schemas[name] = schemas[name].add(MONTH_PARTITION, T.DateType())
    stored = {name: spark.read.schema(schemas[name]).parquet(version_path(root, version, name)) for name in TABLES}
    frames = {name: df.select(*_COLUMNS[name]) for name, df in stored.items()}
    # Detail rows keep the month partition column so date ranges can prune.
    channel = frames["dim_channel"].withColumnRenamed("brand", "channel_brand")
    return Warehouse(
        **frames,
        ad_detail=lambda: stored["fact_campaign_performance"]
        .join(frames["dim_campaign"], "campaign_id", "inner")
        .select(*AD_DETAIL_COLUMNS, MONTH_PARTITION),
        sales_detail=lambda: stored["fact_sales"]
        .join(channel, "channel_id", "inner")
        .select(*SALES_DETAIL_COLUMNS, MONTH_PARTITION),
    )
