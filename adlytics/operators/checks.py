"""Post-load checks of the star schema: row counts, nulls, keys, and
reconciliation of rows and totals across layers. A failed check is a row
with ``passed`` (or ``balanced`` / ``matches``) false, never an exception."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.operators import views
from adlytics.operators.warehouse import (
    DIM_CAMPAIGN_COLUMNS,
    DIM_CHANNEL_COLUMNS,
    DIM_DATE_COLUMNS,
    FACT_CAMPAIGN_COLUMNS,
    FACT_SALES_COLUMNS,
    TABLES,
    Warehouse,
)

VIEW_BUILDERS = {
    "monthly_performance": views.monthly_performance,
    "campaign_performance": views.campaign_performance,
    "region_performance": views.region_performance,
    "channel_performance": views.channel_performance,
    "flexible_performance": views.flexible_performance,
    "kpi_summary": views.kpi_summary,
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_count_check(wh: Warehouse) -> DataFrame:
    """Row count of the five tables and six views; passes when above 0."""
    spark = wh.spark
    objects = [(n, "table", wh.table(n)) for n in TABLES]
    objects += [(n, "view", build(wh)) for n, build in VIEW_BUILDERS.items()]
    parts = [
        spark.range(1).select(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("object_kind"),
            df.select(F.count(F.lit(1))).scalar().alias("row_count"),
        )
        for name, kind, df in objects
    ]
    return _union(parts).withColumn("passed", F.col("row_count") > 0)


# Columns whose nulls are counted after a load.
NULL_CHECKED = (
    ("fact_campaign_performance", "date_id"),
    ("fact_campaign_performance", "campaign_id"),
    ("fact_campaign_performance", "spend_inr"),
    ("fact_sales", "date_id"),
    ("fact_sales", "channel_id"),
)


def null_check(wh: Warehouse) -> DataFrame:
    """Nulls in the fact key and spend columns; passes when 0."""
    parts = []
    for table in ("fact_campaign_performance", "fact_sales"):
        cols = [c for t, c in NULL_CHECKED if t == table]
        counts = wh.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(f"'{table}' as table_name", f"stack({len(cols)}, {stack}) as (column_name, null_count)")
        )
    return _union(parts).withColumn("passed", F.col("null_count") == 0)


_PRIMARY_KEYS = (
    ("dim_date", "date_id"),
    ("dim_campaign", "campaign_id"),
    ("dim_channel", "channel_id"),
    ("fact_campaign_performance", "perf_id"),
    ("fact_sales", "sale_id"),
)
_FOREIGN_KEYS = (
    ("fact_campaign_performance", "date_id", "dim_date"),
    ("fact_campaign_performance", "campaign_id", "dim_campaign"),
    ("fact_sales", "date_id", "dim_date"),
    ("fact_sales", "channel_id", "dim_channel"),
)
_REQUIRED = {
    "dim_date": DIM_DATE_COLUMNS,
    "dim_campaign": DIM_CAMPAIGN_COLUMNS,
    "dim_channel": DIM_CHANNEL_COLUMNS,
    "fact_campaign_performance": FACT_CAMPAIGN_COLUMNS,
    "fact_sales": tuple(c for c in FACT_SALES_COLUMNS if c != "order_id"),
}


def constraint_check(wh: Warehouse) -> DataFrame:
    """Violations of primary keys (null or shared key), foreign keys (value
    absent from the dimension) and not-null columns."""
    spark = wh.spark
    parts = []
    for table, key in _PRIMARY_KEYS:
        df = wh.table(table).select(key)
        shared = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
        violations = df.select(F.count_if(F.col(key).isNull())).scalar() + F.coalesce(
            shared.select(F.sum("count")).scalar(), F.lit(0)
        )
        parts.append(spark.range(1).select(F.lit(f"pk:{table}.{key}").alias("constraint_name"), violations.alias("violations")))
    for table, key, dim in _FOREIGN_KEYS:
        dim_key = "date_id" if dim == "dim_date" else key
        orphans = wh.table(table).select(key).filter(F.col(key).isNotNull()).join(
            wh.table(dim).select(F.col(dim_key).alias(key)), key, "left_anti"
        )
        parts.append(
            spark.range(1).select(
                F.lit(f"fk:{table}.{key}").alias("constraint_name"),
                orphans.select(F.count(F.lit(1))).scalar().alias("violations"),
            )
        )
    for table, cols in _REQUIRED.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        parts.append(
            spark.range(1).select(
                F.lit(f"notnull:{table}").alias("constraint_name"),
                wh.table(table).select(F.count_if(any_null)).scalar().alias("violations"),
            )
        )
    return _union(parts).withColumn("violations", F.col("violations").cast("long")).withColumn(
        "passed", F.col("violations") == 0
    )


def reconcile_row_counts(quality: DataFrame, wh: Warehouse) -> DataFrame:
    """Raw minus duplicates minus invalid dates against cleaned and fact rows,
    per dataset."""
    spark = wh.spark
    facts = spark.range(1).select(
        wh.fact_campaign_performance.select(F.count(F.lit(1))).scalar().alias("ads"),
        wh.fact_sales.select(F.count(F.lit(1))).scalar().alias("sales"),
    ).selectExpr("stack(2, 'ads', ads, 'sales', sales) as (dataset, fact_rows)")
    out = quality.select("dataset", "raw_rows", "duplicate_rows", "invalid_date_rows", "clean_rows").join(
        facts, "dataset", "left"
    )
    balanced = (F.col("raw_rows") - F.col("duplicate_rows") - F.col("invalid_date_rows") == F.col("clean_rows")) & (
        F.col("clean_rows") == F.col("fact_rows")
    )
    return out.withColumn("balanced", F.coalesce(balanced, F.lit(False)))


def reconcile_spend_totals(wh: Warehouse) -> DataFrame:
    """Total ad spend of the fact against every view, and store revenue of the
    sales fact against the spend-versus-sales view (relative tolerance 1e-9)."""
    spark = wh.spark
    ad_sources = {
        "fact_campaign_performance": (wh.fact_campaign_performance, "spend_inr"),
        "monthly_performance": (views.monthly_performance(wh), "total_spend_inr"),
        "campaign_performance": (views.campaign_performance(wh), "total_spend_inr"),
        "region_performance": (views.region_performance(wh), "total_spend_inr"),
        "flexible_performance": (views.flexible_performance(wh), "spend_inr"),
        "kpi_summary": (views.kpi_summary(wh), "total_spend_inr"),
    }
    vs = views.spend_vs_sales(wh)
    parts = []
    for name, (df, col) in ad_sources.items():
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("source"),
                df.select(F.sum(col)).scalar().alias("total_spend_inr"),
                F.lit(None).cast("double").alias("total_store_revenue_inr"),
            )
        )
    parts.append(
        spark.range(1).select(
            F.lit("spend_vs_sales").alias("source"),
            vs.select(F.sum("ad_spend_inr")).scalar().alias("total_spend_inr"),
            vs.select(F.sum("store_revenue_inr")).scalar().alias("total_store_revenue_inr"),
        )
    )
    parts.append(
        spark.range(1).select(
            F.lit("fact_sales").alias("source"),
            F.lit(None).cast("double").alias("total_spend_inr"),
            wh.fact_sales.select(F.sum("total_sales_inr")).scalar().alias("total_store_revenue_inr"),
        )
    )
    out = _union(parts)
    fact_spend = wh.fact_campaign_performance.select(F.sum("spend_inr")).scalar()
    fact_revenue = wh.fact_sales.select(F.sum("total_sales_inr")).scalar()

    def close(a, b):
        return F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))

    spend_ok = F.col("total_spend_inr").isNull() | close(F.coalesce(F.col("total_spend_inr"), F.lit(0.0)), F.coalesce(fact_spend, F.lit(0.0)))
    revenue_ok = F.col("total_store_revenue_inr").isNull() | close(
        F.coalesce(F.col("total_store_revenue_inr"), F.lit(0.0)), F.coalesce(fact_revenue, F.lit(0.0))
    )
    return out.withColumn("matches", spend_ok & revenue_ok)
