"""Star-schema jobs: the tables, the load with its checks, and the views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import checks, views
from adlytics.plans.cleaning_jobs import quality_report
from adlytics.plans.common import ADS, SALES, default_output_root, load_star_schema, warehouse
from adlytics.sources.exports import require_tables


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every report day of either cleaned table with calendar parts."""
    return warehouse(spark, source_dir).dim_date


def dim_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbered distinct campaign attribute combinations."""
    return warehouse(spark, source_dir, ADS).dim_campaign


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbered distinct (brand, sales channel) pairs."""
    return warehouse(spark, source_dir, SALES).dim_channel


def fact_campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad fact: one row per cleaned ad row, keyed to date and campaign, stored
    by report month."""
    return warehouse(spark, source_dir, ADS).fact_campaign_performance


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per cleaned sales row, with net revenue, stored by
    report month."""
    return warehouse(spark, source_dir, SALES).fact_sales


def load_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the star schema from both exports, store it as one new version
    (facts split by report month), publish it, run the null and constraint
    checks on the stored tables, and return a row count per table and view.
    Fails early when an input table is missing."""
    require_tables(spark, source_dir, ["ad_export", "shop_export"])
    root = root or default_output_root(spark, "warehouse")
    stored, version = load_star_schema(spark, source_dir, root)
    base = f"{root}/versions/{version}/checks"
    checks.null_check(stored).write.mode("overwrite").parquet(f"{base}/null_check")
    checks.constraint_check(stored).write.mode("overwrite").parquet(f"{base}/constraint_check")
    counts = checks.row_count_check(stored)
    counts.write.mode("overwrite").parquet(f"{base}/row_counts")
    return spark.read.parquet(f"{base}/row_counts")


def warehouse_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the fact key and spend columns."""
    return checks.null_check(warehouse(spark, source_dir))


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key, foreign-key and not-null violations of the star schema."""
    return checks.constraint_check(warehouse(spark, source_dir))


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows from raw export through cleaning to the facts, per dataset."""
    return checks.reconcile_row_counts(quality_report(spark, source_dir), warehouse(spark, source_dir))


def reconcile_spend_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and store revenue totals of the facts against every view."""
    return checks.reconcile_spend_totals(warehouse(spark, source_dir))


def sales_by_brand_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store totals per report day and brand."""
    return views.sales_by_brand_day(warehouse(spark, source_dir, SALES))


def monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ad totals, ratios and fanned-out store sales by brand and region."""
    return views.monthly_performance(warehouse(spark, source_dir))


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime totals per campaign dimension row."""
    return views.campaign_performance(warehouse(spark, source_dir, ADS))


def region_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ad totals with ROAS and ROI by brand and region."""
    return views.region_performance(warehouse(spark, source_dir, ADS))


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sales by month, brand, channel and region."""
    return views.channel_performance(warehouse(spark, source_dir, SALES))


def flexible_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ad fact row with calendar, attributes and brand-day sales."""
    return views.flexible_performance(warehouse(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPI table by brand and region."""
    return views.kpi_summary(warehouse(spark, source_dir))


def spend_vs_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad spend against store revenue per brand and month, sales counted once."""
    return views.spend_vs_sales(warehouse(spark, source_dir))


def spend_vs_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad spend against store revenue per brand, region and month, each sale
    counted once under its own region (the corrected counterpart of the
    region-level views, which give every region the brand's whole sales)."""
    return views.spend_vs_sales(warehouse(spark, source_dir), ("brand", "region", "year", "month"))
