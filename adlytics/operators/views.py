"""Analytical views over the star schema.

``monthly_performance``, ``kpi_summary`` and ``flexible_performance``
reproduce the published dashboard views including their store-sales
fan-out: daily store totals per brand are attached to every ad row of that
brand and day, so summing them counts a brand-day's sales once per ad row,
drops sales on days without ad rows and gives every region the whole
brand's sales. ``spend_vs_sales`` is the corrected comparison that counts
each sale once.

Store sales are always aggregated to (date, brand) before they meet the ad
rows, so the fan-out join's build side is bounded by days x brands. The monthly
views also sum the ad rows per day first, so no ad row is shuffled for that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.dates import calendar_columns, month_start
from adlytics.functions.ratios import ratio_or_null, round_half_up
from adlytics.operators.warehouse import Warehouse

CALENDAR = ("day_of_week", "week", "month", "month_name", "quarter", "year")


def ad_rows(wh: Warehouse) -> DataFrame:
    """Ad fact rows with their campaign attributes and calendar parts.

    Calendar parts are the date dimension's own expressions applied to
    ``date_id``; every fact date is a dimension member, so this equals the
    join with ``dim_date`` without its shuffle.
    """
    return wh.ads().withColumns(calendar_columns(F.col("date_id")))


def sales_rows(wh: Warehouse) -> DataFrame:
    """Sales fact rows with their channel and calendar parts. The sale keeps
    its own brand column; the channel's brand is ``channel_brand``."""
    return wh.sales().withColumns(calendar_columns(F.col("date_id")))


def ad_totals(purchases_name: str = "total_purchases") -> list[Column]:
    """The five summed ad inputs."""
    return [
        F.sum("spend_inr").alias("total_spend_inr"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("purchases").alias(purchases_name),
        F.sum("conversion_value_inr").alias("total_conversion_value_inr"),
    ]


def view_ratios(spend: str = "total_spend_inr", impressions: str = "total_impressions",
                clicks: str = "total_clicks", value: str = "total_conversion_value_inr") -> dict[str, Column]:
    """Rounded ratios of sums, null on a zero denominator."""
    s, i, c, v = F.col(spend), F.col(impressions), F.col(clicks), F.col(value)
    return {
        "agg_ctr_pct": round_half_up(ratio_or_null(c * 100, i), 4),
        "agg_cpc_inr": round_half_up(ratio_or_null(s, c), 2),
        "agg_cpm_inr": round_half_up(ratio_or_null(s * 1000, i), 2),
        "agg_roas": round_half_up(ratio_or_null(v, s), 4),
        "agg_roi_pct": round_half_up(ratio_or_null((v - s) * 100, s), 2),
    }


def sales_by_brand_day(wh: Warehouse) -> DataFrame:
    """Store totals per report day and sale brand, with average order value
    (2 decimals, null when there are no orders)."""
    return (
        wh.sales().groupBy("date_id", "brand")
        .agg(
            F.sum("total_sales_inr").alias("total_sales_inr"),
            F.sum("returns_inr").alias("returns_inr"),
            F.sum("net_revenue_inr").alias("net_revenue_inr"),
            F.sum("total_orders").alias("total_orders"),
        )
        .withColumn(
            "avg_order_value_inr",
            round_half_up(ratio_or_null(F.col("total_sales_inr"), F.col("total_orders")), 2),
        )
    )


def _with_brand_day_sales(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach the (date, brand) store totals to every row."""
    daily = sales_by_brand_day(wh).select(
        "date_id",
        "brand",
        F.col("total_sales_inr").alias("shopify_sales_inr"),
        F.col("returns_inr").alias("shopify_returns_inr"),
        F.col("net_revenue_inr").alias("shopify_net_revenue_inr"),
        F.col("total_orders").alias("shopify_orders"),
        F.col("avg_order_value_inr").alias("shopify_avg_order_value_inr"),
    )
    return rows.join(daily, ["date_id", "brand"], "left")


def _daily_totals(wh: Warehouse, purchases_name: str, count_campaigns: bool = False) -> DataFrame:
    """Ad totals and number of ad rows per day, brand and region.

    With ``count_campaigns``, the same pass over the ad rows also groups them by
    month and campaign name; a month's names are then counted in one further row
    per brand and region, whose ``date_id`` is null and whose totals do not count.
    """
    keys = ["report_month", "brand", "region", "date_id"]
    rows = wh.ads().withColumn("report_month", month_start(F.col("date_id")))
    totals = [*ad_totals(purchases_name), F.count("*").alias("ad_rows")]
    if not count_campaigns:
        return rows.groupBy(*keys).agg(*totals)
    both = rows.groupingSets([keys, [*keys[:3], "campaign_name"]], *keys, "campaign_name").agg(*totals)
    names = [c for c in both.columns if c not in (*keys, "campaign_name")]
    return both.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("date_id").isNotNull(), F.col(c))).alias(c) for c in names], F.count("campaign_name").alias("active_campaigns")
    )


def _monthly(daily: DataFrame, wh: Warehouse, store_names: tuple[str, str, str, str]) -> DataFrame:
    """Sums of ``daily`` per month, brand and region, with the store totals
    counted once per ad row of their brand and day (the fan-out)."""
    sums = [c for c in daily.columns if c not in ("report_month", "brand", "region", "date_id", "ad_rows")]
    sources = ("shopify_sales_inr", "shopify_returns_inr", "shopify_net_revenue_inr", "shopify_orders")
    out = _with_brand_day_sales(daily, wh).groupBy("report_month", "brand", "region").agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.coalesce(F.sum(F.col(c) * F.col("ad_rows")), F.lit(0.0)).alias(name) for c, name in zip(sources, store_names)],
    )
    calendar = calendar_columns(F.col("report_month"))
    return out.withColumns({c: calendar[c] for c in ("year", "quarter", "month", "month_name")})


def monthly_performance(wh: Warehouse) -> DataFrame:
    """Monthly ad totals, ratios and (fanned-out) store sales by brand and
    region."""
    store = ("total_shopify_revenue_inr", "total_returns_inr", "total_net_revenue_inr", "total_shopify_orders")
    out = _monthly(_daily_totals(wh, "total_ad_purchases"), wh, store)
    ratio_cols = view_ratios()
    return out.withColumns(ratio_cols).select(
        "year", "quarter", "month", "month_name", "brand", "region",
        "total_spend_inr", "total_impressions", "total_clicks", "total_ad_purchases", "total_conversion_value_inr",
        *store, *ratio_cols,
    )


def campaign_performance(wh: Warehouse) -> DataFrame:
    """Lifetime totals, ratios, first and last date and flagged-row counts
    per campaign dimension row."""
    out = wh.ads().groupBy("brand", "campaign_name", "status", "region").agg(
        F.min("date_id").alias("first_seen_date"),
        F.max("date_id").alias("last_seen_date"),
        *ad_totals(),
        F.sum("is_unusual_spend").cast("long").alias("days_unusual_spend"),
        F.sum("is_unusual_cpc").cast("long").alias("days_unusual_cpc"),
    )
    cols = [
        "brand", "campaign_name", "status", "region", "first_seen_date", "last_seen_date",
        "total_spend_inr", "total_impressions", "total_clicks", "total_purchases", "total_conversion_value_inr",
    ]
    return out.withColumns(view_ratios()).select(
        *cols, "agg_ctr_pct", "agg_cpc_inr", "agg_cpm_inr", "agg_roas", "agg_roi_pct",
        "days_unusual_spend", "days_unusual_cpc",
    )


def region_performance(wh: Warehouse) -> DataFrame:
    """Monthly ad totals with ROAS and ROI by brand and region."""
    out = ad_rows(wh).groupBy("year", "month", "month_name", "brand", "region").agg(*ad_totals())
    ratios = view_ratios()
    return out.withColumns({"agg_roas": ratios["agg_roas"], "agg_roi_pct": ratios["agg_roi_pct"]})


def region_performance_of_days(daily: DataFrame) -> DataFrame:
    """:func:`region_performance` from stored totals per ``date``, brand and
    region, which spare the fact rows. Days without ad rows do not count."""
    calendar = calendar_columns(F.col("date"))
    months = daily.where("ad_rows > 0").withColumns({c: calendar[c] for c in ("year", "month", "month_name")})
    ratios = view_ratios()
    out = months.groupBy("year", "month", "month_name", "brand", "region").agg(*ad_totals())
    return out.withColumns({"agg_roas": ratios["agg_roas"], "agg_roi_pct": ratios["agg_roi_pct"]})


def channel_performance(wh: Warehouse) -> DataFrame:
    """Store sales by month, channel brand, sales channel and sale region."""
    out = (
        sales_rows(wh)
        .groupBy("year", "month", "month_name", F.col("channel_brand").alias("brand"), "sales_channel", "region")
        .agg(
            F.sum("total_sales_inr").alias("total_sales_inr"),
            F.sum("returns_inr").alias("total_returns_inr"),
            F.sum("net_revenue_inr").alias("total_net_revenue_inr"),
            F.sum("total_orders").alias("total_orders"),
        )
    )
    return out.withColumn(
        "avg_order_value_inr", round_half_up(ratio_or_null(F.col("total_sales_inr"), F.col("total_orders")), 2)
    )


FLEXIBLE_COLUMNS = (
    "date_id", "day_of_week", "week", "month", "month_name", "quarter", "year",
    "brand", "campaign_name", "campaign_status", "region",
    "spend_inr", "impressions", "clicks", "purchases", "conversion_value_inr",
    "ctr_pct", "cpc_inr", "cpm_inr", "roas", "roi_pct",
    "metric_recalc_flag", "is_unusual_spend", "is_unusual_cpc",
    "shopify_sales_inr", "shopify_returns_inr", "shopify_net_revenue_inr", "shopify_orders",
    "shopify_avg_order_value_inr",
)


def flexible_performance(wh: Warehouse) -> DataFrame:
    """Every ad fact row with calendar, campaign attributes, metrics, flags
    and its brand-day store totals (null when there are none; repeated on
    every ad row of the brand-day, so they must not be summed)."""
    rows = _with_brand_day_sales(ad_rows(wh), wh).withColumnRenamed("status", "campaign_status")
    return rows.select(*FLEXIBLE_COLUMNS)


def kpi_summary(wh: Warehouse) -> DataFrame:
    """Monthly KPI table by brand and region: distinct campaign names of any
    status, ad totals, ratios and fanned-out store sums."""
    store = ("shopify_revenue_inr", "shopify_returns_inr", "shopify_net_revenue_inr", "shopify_total_orders")
    out = _monthly(_daily_totals(wh, "total_purchases", count_campaigns=True), wh, store)
    ratio_cols = view_ratios()
    return out.withColumns(ratio_cols).select(
        "brand", "region", "year", "quarter", "month", "month_name", "active_campaigns",
        "total_spend_inr", "total_impressions", "total_clicks", "total_purchases", "total_conversion_value_inr",
        *ratio_cols, *store,
    )


def spend_vs_sales(wh: Warehouse, by: tuple[str, ...] = ("brand", "year", "month")) -> DataFrame:
    """Ad spend against store revenue, each fact aggregated on its own before
    the two meet, so every sale counts once. ``by`` holds any of brand,
    region and the calendar columns; the ad side uses the campaign's
    attributes, the store side the sale's own."""
    ads = ad_rows(wh).groupBy(*by).agg(
        F.sum("spend_inr").alias("ad_spend_inr"),
        F.sum("conversion_value_inr").alias("ad_conversion_value_inr"),
    )
    store = sales_rows(wh).groupBy(*by).agg(
        F.sum("total_sales_inr").alias("store_revenue_inr"),
        F.sum("net_revenue_inr").alias("store_net_revenue_inr"),
        F.sum("total_orders").alias("store_orders"),
    )
    joined = ads.join(store, list(by), "full_outer")
    zero = F.lit(0.0)
    out = joined.select(
        *by,
        F.coalesce("ad_spend_inr", zero).alias("ad_spend_inr"),
        F.coalesce("ad_conversion_value_inr", zero).alias("ad_conversion_value_inr"),
        F.coalesce("store_revenue_inr", zero).alias("store_revenue_inr"),
        F.coalesce("store_net_revenue_inr", zero).alias("store_net_revenue_inr"),
        F.coalesce("store_orders", zero).alias("store_orders"),
    )
    return out.withColumn("roas_on_store_revenue", ratio_or_null(F.col("store_revenue_inr"), F.col("ad_spend_inr")))
