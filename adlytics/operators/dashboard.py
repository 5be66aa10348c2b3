"""Every breakdown of the dashboard pages under saved filter settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.ratios import ratio_or_zero
from adlytics.operators.measures import (
    AD_SLICES,
    AD_SUMS,
    SALES_SLICES,
    ad_sum_columns,
    derived_measures,
    sales_sum_columns,
    selected_rows,
    slicer_settings,
)
from adlytics.operators.warehouse import Warehouse

# Breakdowns of ad rows: visual -> the column that gives its members.
AD_VISUALS = {"day": "date_id", "campaign": "campaign_name", "status": "own_status", "brand": "own_brand", "region": "own_region"}

DASHBOARD_COLUMNS = (
    "slicer_id", "visual", "member",
    "total_spend", "total_conversion_value", "total_conversions", "spend_share",
    "ctr", "cpc", "roas", "roi", "conversion_rate",
    "total_shopify_revenue", "net_shopify_revenue",
)


def dashboard_breakdowns(wh: Warehouse, slicers: DataFrame) -> DataFrame:
    """One row per saved setting, visual and member with selected rows.

    Settings select rows as in :func:`~adlytics.operators.measures.measures_by_slicer`.
    Regions also get their share of the spend that the setting would select in all
    regions, 0 if that is 0. Measures of the other fact are null.

    Facts shrink to one row per day and attribute combination before they meet the
    settings, so the five ad breakdowns are dealt from totals, not from fact rows.
    """
    settings = slicer_settings(slicers)
    daily = wh.ads().groupBy("date_id", "campaign_name", *AD_SLICES).agg(*ad_sum_columns())
    selected = selected_rows(daily.withColumns({f"own_{a}": F.col(a) for a in AD_SLICES}), settings, AD_SLICES)
    members = F.array(*[
        F.struct(F.lit(visual).alias("visual"), F.col(column).cast("string").alias("member")) for visual, column in AD_VISUALS.items()
    ])
    ads = (
        selected.select("slicer_id", F.inline(members), *AD_SUMS)
        .groupBy("slicer_id", "visual", "member")
        .agg(*[F.sum(name).alias(name) for name in AD_SUMS])
        .withColumns(derived_measures())
    )
    anywhere = settings.withColumn("sel_region", F.lit(None).cast("string"))
    spend = daily.groupBy("date_id", *AD_SLICES).agg(F.sum("total_spend").alias("spend"))
    all_regions = selected_rows(spend, anywhere, AD_SLICES).groupBy("slicer_id").agg(F.sum("spend").alias("all_regions"))
    share = F.when(F.col("visual") == "region", ratio_or_zero(F.col("total_spend"), F.col("all_regions")))
    ads = ads.join(all_regions, "slicer_id", "left").withColumn("spend_share", share)

    revenue = ("total_shopify_revenue", "net_shopify_revenue")
    sales_daily = wh.sales().groupBy("date_id", *SALES_SLICES).agg(*sales_sum_columns(revenue))
    sales = (
        selected_rows(sales_daily.withColumn("member", F.col("sales_channel")), settings, SALES_SLICES)
        .groupBy("slicer_id", F.lit("sales_channel").alias("visual"), "member")
        .agg(*[F.sum(name).alias(name) for name in revenue])
    )
    return ads.unionByName(sales, allowMissingColumns=True).select(*DASHBOARD_COLUMNS)
