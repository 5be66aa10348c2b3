"""Stored cleaned rows of the exports, and the warehouse that is read from them.

Each export is stored on its own, so a job that only needs sales never cleans an ad.
Rows are stored without what follows from them, with numbers as they were parsed:
repairs and ratios are computed when rows are read, outlier flags from the table's
stored moments. So the audit can count what was repaired without cleaning again. Most jobs read rows with their
attributes and no ids; dimensions are numbered, and facts keyed and stored, once
a job asks for them.

Rows are written by the tasks that deduplicated them, each into the folders of its
report months, so they are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.cleaning import (
    AD_METRICS, OUTLIER_FLAGS, SHOP_METRICS, ad_metric_columns, add_row_metrics, outlier_moments, shop_metric_columns, zscore_flags,
)
from adlytics.operators.warehouse import (
    AD_DETAIL_COLUMNS, FACT_CAMPAIGN_COLUMNS, FACT_SALES_COLUMNS, MONTH_PARTITION, Warehouse,
    build_dim_campaign, build_dim_channel, build_dim_date, build_fact_campaign, build_fact_sales, sales_detail_from_clean,
)
from adlytics.sources.storage import current_version, new_version_id, path_exists, publish_version, version_path

_METRICS = "spend_inr double, impressions double, clicks double, purchases double, conversion_value_inr double, metric_recalc_flag int"
_SALES = "region string, total_sales_inr double, returns_inr double, total_orders double"
_AD_VALUES, _SALES_VALUES = (", ".join(f"{raw}__value double" for raw, _ in metrics) for metrics in (AD_METRICS, SHOP_METRICS))

#: Stored tables. The rows of an export and its facts are also split by report month.
SCHEMAS = {
    "ads": f"date date, brand string, campaign_name string, status string, region string, {_AD_VALUES}",
    "ad_facts": f"perf_id bigint, date_id date, campaign_id bigint, {_METRICS}",
    "moments": "s struct<spend_inr_mean: double, spend_inr_sd: double, cpc_inr_mean: double, cpc_inr_sd: double>",
    "sales": f"date date, order_id string, brand string, sales_channel string, region string, {_SALES_VALUES}",
    "sales_facts": f"sale_id bigint, date_id date, channel_id bigint, order_id string, brand string, {_SALES}, net_revenue_inr double",
}


def _columns(table: str) -> list[str]:
    return [x.split()[0] for x in SCHEMAS[table].split(", ")]


def _write_by_month(rows: DataFrame, table: str, day: str, path: str) -> None:
    months = rows.select(*_columns(table), F.trunc(day, "month").alias(MONTH_PARTITION))
    months.sortWithinPartitions(MONTH_PARTITION, day).write.partitionBy(MONTH_PARTITION).parquet(path)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table] + ("" if table == "moments" else f", {MONTH_PARTITION} date")).parquet(path)


def read_dated(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored 'ads' or 'sales' of ``root`` with their numbers as parsed."""
    return _read(spark, table, version_path(root, current_version(spark, root), table))


def _repaired(table: str, rows: DataFrame) -> DataFrame:
    labels = [x for x in _columns(table) if not x.endswith("__value")]
    return rows.select(*labels, *(ad_metric_columns() if table == "ads" else shop_metric_columns()), MONTH_PARTITION)


def write_ads(labelled: DataFrame, root: str) -> None:
    """Publish ad rows with cleaned labels and parsed values as the stored ads of ``root``."""
    spark, version = labelled.sparkSession, new_version_id()
    _write_by_month(labelled, "ads", "date", version_path(root, version, "ads"))
    stored = add_row_metrics(_repaired("ads", _read(spark, "ads", version_path(root, version, "ads"))))
    outlier_moments(stored).write.parquet(version_path(root, version, "moments"))
    publish_version(spark, root, version)


def write_sales(labelled: DataFrame, root: str) -> None:
    """Publish sales rows with cleaned labels and parsed values as the stored sales of ``root``."""
    version = new_version_id()
    _write_by_month(labelled, "sales", "date", version_path(root, version, "sales"))
    publish_version(labelled.sparkSession, root, version)


def read_cleaned(spark: SparkSession, ads_root: str | None, sales_root: str | None) -> Warehouse:
    """The warehouse of stored ads, stored sales or both. What needs an export
    that is not given is None."""
    built: dict[str, DataFrame] = {}

    def once(name: str, build) -> DataFrame:
        if name not in built:
            built[name] = build()
        return built[name]

    def table(root: str, name: str) -> DataFrame:
        return once(name, lambda: _read(spark, name, version_path(root, current_version(spark, root), name)))

    def facts(root: str, name: str, build) -> DataFrame:
        own = f"{root}/{name}"
        if not path_exists(spark, f"{own}/_published"):
            version = new_version_id()
            _write_by_month(build(), name, "date_id", version_path(own, version, name))
            publish_version(spark, own, version)
        return table(own, name)

    def repaired_ads() -> DataFrame:
        return once("repaired_ads", lambda: _repaired("ads", table(ads_root, "ads")))

    def measured(rows: DataFrame) -> DataFrame:
        return zscore_flags(add_row_metrics(rows), OUTLIER_FLAGS, moments=table(ads_root, "moments"))

    def ads() -> DataFrame:
        return once("measured", lambda: measured(repaired_ads()))

    def sales() -> DataFrame:
        return once("repaired_sales", lambda: _repaired("sales", table(sales_root, "sales")))

    def dim_campaign() -> DataFrame:
        return once("dim_campaign", lambda: build_dim_campaign(table(ads_root, "ads")))

    def dim_channel() -> DataFrame:
        return once("dim_channel", lambda: build_dim_channel(sales()))

    def ad_facts() -> DataFrame:
        keyed = lambda: build_fact_campaign(repaired_ads(), dim_campaign(), _columns("ad_facts")[3:])
        return measured(facts(ads_root, "ad_facts", keyed)).select(*FACT_CAMPAIGN_COLUMNS)

    def sales_facts() -> DataFrame:
        return facts(sales_root, "sales_facts", lambda: build_fact_sales(sales(), dim_channel())).select(*FACT_SALES_COLUMNS)

    return Warehouse(
        dim_date=(lambda: build_dim_date(table(ads_root, "ads"), sales())) if ads_root and sales_root else None,
        dim_campaign=dim_campaign if ads_root else None,
        dim_channel=dim_channel if sales_root else None,
        fact_campaign_performance=ad_facts if ads_root else None,
        fact_sales=sales_facts if sales_root else None,
        ad_detail=(lambda: ads().withColumnRenamed("date", "date_id").select(*AD_DETAIL_COLUMNS, MONTH_PARTITION)) if ads_root else None,
        sales_detail=(lambda: sales_detail_from_clean(sales(), (MONTH_PARTITION,))) if sales_root else None,
    )
