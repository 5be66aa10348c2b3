"""Report datasets: the table behind each dashboard visual.

All are built from the ad or sales detail rows with base measures; shares
and rankings are taken over already aggregated rows (one per dimension
member), never over fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.ratios import ratio_or_zero
from adlytics.operators.measures import ad_sum_columns, sales_sum_columns
from adlytics.operators.warehouse import Warehouse


def _global_share(df: DataFrame, col: str = "total_spend") -> DataFrame:
    total = df.select(F.sum(col)).scalar()
    return df.withColumn("spend_share", ratio_or_zero(F.col(col), total))


def top_n(df: DataFrame, n: int, order) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (a distributed
    top-k: each task keeps its best n before the final merge)."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_trend(wh: Warehouse) -> DataFrame:
    """Spend and conversions per day with ad rows."""
    return wh.ads().groupBy("date_id").agg(*ad_sum_columns(["total_spend", "total_conversions"]))


def top_campaigns_by_spend(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` campaign names (brands, regions and statuses merged) with the
    most spend, with conversions and ROAS."""
    by_name = wh.ads().groupBy("campaign_name").agg(
        *ad_sum_columns(["total_spend", "total_conversions", "total_conversion_value"])
    )
    by_name = by_name.withColumn("roas", ratio_or_zero(F.col("total_conversion_value"), F.col("total_spend")))
    ranked = top_n(by_name, n, [F.desc("total_spend"), F.asc("campaign_name")])
    return ranked.select("rank", "campaign_name", "total_spend", "total_conversions", "roas")


def status_breakdown(wh: Warehouse) -> DataFrame:
    """Spend and conversion value by campaign status."""
    return wh.ads().groupBy("status").agg(*ad_sum_columns(["total_spend", "total_conversion_value"]))


def brand_spend_mix(wh: Warehouse) -> DataFrame:
    """Spend by brand (brands with ad rows only)."""
    return wh.ads().groupBy("brand").agg(*ad_sum_columns(["total_spend"]))


def region_spend_share(wh: Warehouse) -> DataFrame:
    """Spend by campaign region and its share of all spend."""
    return _global_share(wh.ads().groupBy("region").agg(*ad_sum_columns(["total_spend"])))


def brand_region_spend_share(wh: Warehouse) -> DataFrame:
    """Spend by brand and region and its share of the brand's spend."""
    agg = wh.ads().groupBy("brand", "region").agg(*ad_sum_columns(["total_spend"]))
    brand_total = F.sum("total_spend").over(Window.partitionBy("brand"))
    return agg.withColumn("spend_share", ratio_or_zero(F.col("total_spend"), brand_total))


def region_matrix(wh: Warehouse) -> DataFrame:
    """Per region: spend, share of spend, conversions, CPC, CTR and ROAS."""
    agg = wh.ads().groupBy("region").agg(*ad_sum_columns())
    agg = _global_share(agg)
    return agg.select(
        "region",
        "total_spend",
        "spend_share",
        "total_conversions",
        ratio_or_zero(F.col("total_spend"), F.col("total_clicks")).alias("cpc"),
        ratio_or_zero(F.col("total_clicks"), F.col("total_impressions")).alias("ctr"),
        ratio_or_zero(F.col("total_conversion_value"), F.col("total_spend")).alias("roas"),
    )


def channel_revenue(wh: Warehouse) -> DataFrame:
    """Gross and net store revenue by sales channel (brands merged)."""
    return wh.sales().groupBy("sales_channel").agg(*sales_sum_columns(["total_shopify_revenue", "net_shopify_revenue"]))


def brand_drill_through(wh: Warehouse) -> DataFrame:
    """Drill-through page per brand of the campaign dimension: status and
    region breakdowns of the brand's ad rows, and the channel breakdown of all
    sales (the brand filter sits on the campaign dimension and does not reach
    sales, so those rows repeat per brand)."""
    ads = wh.ads()
    status = ads.groupBy("brand", F.col("status").alias("member")).agg(
        *ad_sum_columns(["total_spend", "total_conversion_value"])
    ).withColumn("section", F.lit("status"))
    region = ads.groupBy("brand", F.col("region").alias("member")).agg(*ad_sum_columns(["total_spend"]))
    region = region.withColumn(
        "spend_share", ratio_or_zero(F.col("total_spend"), F.sum("total_spend").over(Window.partitionBy("brand")))
    ).withColumn("section", F.lit("region"))
    # The channel rows (one per sales channel member) travel as one small
    # array and are repeated under each brand.
    channel_rows = channel_revenue(wh).select(
        F.struct(
            F.col("sales_channel").alias("member"),
            "total_shopify_revenue",
            "net_shopify_revenue",
        ).alias("r")
    )
    channel_list = channel_rows.select(F.collect_list("r")).scalar()
    per_brand = (
        ads.select("brand").distinct()
        .select("brand", F.explode(channel_list).alias("r"))
        .select("brand", "r.*")
        .withColumn("section", F.lit("sales_channel"))
    )
    cols = [
        "brand", "section", "member", "total_spend", "total_conversion_value", "spend_share",
        "total_shopify_revenue", "net_shopify_revenue",
    ]
    parts = [p.select(*[F.col(c) if c in p.columns else F.lit(None).cast("double" if c not in ("brand", "section", "member") else "string").alias(c) for c in cols]) for p in (status, region, per_brand)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def top_campaigns_by_conversions(wh: Warehouse, n: int = 10) -> DataFrame:
    """The ``n`` campaign names with the most conversions, with CTR and
    conversion rate."""
    agg = wh.ads().groupBy("campaign_name").agg(*ad_sum_columns(["total_conversions", "total_clicks", "total_impressions"]))
    agg = agg.withColumns(
        {
            "ctr": ratio_or_zero(F.col("total_clicks"), F.col("total_impressions")),
            "conversion_rate": ratio_or_zero(F.col("total_conversions"), F.col("total_clicks")),
        }
    )
    ranked = top_n(agg, n, [F.desc("total_conversions"), F.asc("campaign_name")])
    return ranked.select("rank", "campaign_name", "total_conversions", "ctr", "conversion_rate")


def campaign_efficiency(wh: Warehouse) -> DataFrame:
    """Spend, conversions and ROI for every campaign name."""
    agg = wh.ads().groupBy("campaign_name").agg(*ad_sum_columns(["total_spend", "total_conversions", "total_conversion_value"]))
    roi = ratio_or_zero(F.col("total_conversion_value") - F.col("total_spend"), F.col("total_spend"))
    return agg.select("campaign_name", "total_spend", "total_conversions", roi.alias("roi"))


def audience_kpis(wh: Warehouse) -> DataFrame:
    """One row: conversion rate, CPM and CTR over all ad rows."""
    agg = wh.ads().agg(*ad_sum_columns(["total_conversions", "total_clicks", "total_impressions", "total_spend"]))
    return agg.select(
        ratio_or_zero(F.col("total_conversions"), F.col("total_clicks")).alias("conversion_rate"),
        ratio_or_zero(F.col("total_spend") * 1000, F.col("total_impressions")).alias("cpm"),
        ratio_or_zero(F.col("total_clicks"), F.col("total_impressions")).alias("ctr"),
    )


def brand_month_scorecard(wh: Warehouse) -> DataFrame:
    """Per brand and month (either side present): spend, store revenue
    counted once, ROAS, the brand's share of the month's spend, and the change
    against the brand's previous calendar month."""
    from adlytics.operators.views import spend_vs_sales

    base = spend_vs_sales(wh)
    month_total = F.sum("ad_spend_inr").over(Window.partitionBy("year", "month"))
    scored = base.select(
        "brand",
        "year",
        "month",
        "ad_spend_inr",
        "store_revenue_inr",
        ratio_or_zero(F.col("ad_conversion_value_inr"), F.col("ad_spend_inr")).alias("roas"),
        ratio_or_zero(F.col("ad_spend_inr"), month_total).alias("spend_share"),
        F.make_date("year", "month", F.lit(1)).alias("_m"),
    )
    prev = base.select(
        "brand",
        F.add_months(F.make_date("year", "month", F.lit(1)), 1).alias("_m"),
        F.col("ad_spend_inr").alias("previous_month_spend"),
    )
    out = scored.join(prev, ["brand", "_m"], "left")
    from adlytics.functions.ratios import ratio_or_null

    change = ratio_or_null(F.col("ad_spend_inr") - F.col("previous_month_spend"), F.col("previous_month_spend"))
    return out.select(
        "brand", "year", "month", "ad_spend_inr", "store_revenue_inr", "roas", "spend_share",
        "previous_month_spend", change.alias("mom_spend_change"),
    )
