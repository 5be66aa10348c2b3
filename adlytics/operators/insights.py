"""Insight queries of the analysis app: ad-hoc SQL, filtered detail, the
historical ROAS table, anomaly lists and digests, and the parameterised
business questions.

Rankings that return "the" best or worst group order nulls last and break
ties on the group key in code-point order, so every answer is unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.functions.dates import month_start
from adlytics.functions.ratios import ratio_or_null, round_half_up
from adlytics.operators import checks, views
from adlytics.operators.measures import monthly_spend_change
from adlytics.operators.warehouse import TABLES, Warehouse, in_period

# SQL names under which the warehouse is queryable: the five tables, the
# views under their own names, and the names the published dashboard schema
# used for the same objects.
VIEW_ALIASES = {
    "vw_powerbi_monthly_performance": "monthly_performance",
    "vw_powerbi_campaign_performance": "campaign_performance",
    "vw_powerbi_region_performance": "region_performance",
    "vw_powerbi_channel_performance": "channel_performance",
    "vw_ai_flexible_performance": "flexible_performance",
    "vw_ai_kpi_summary": "kpi_summary",
}

# Default row cap of ad-hoc SQL answers.
AD_HOC_LIMIT = 50


def register_views(wh: Warehouse, text: str = "") -> list[str]:
    """Register the tables and views as temporary views; returns the names. If
    ``text`` has any of the names in it, only those are built and registered."""
    builders = {name: lambda wh, name=name: wh.table(name) for name in TABLES}
    builders |= {**checks.VIEW_BUILDERS, "sales_by_brand_day": views.sales_by_brand_day, "spend_vs_sales": views.spend_vs_sales}
    builders |= {alias: builders[name] for alias, name in VIEW_ALIASES.items()}
    names = [name for name in builders if name.lower() in text.lower()] or list(builders)
    for name in names:
        builders[name](wh).createOrReplaceTempView(name)
    return sorted(names)


def run_sql(spark: SparkSession, sql: str, limit: int | None = AD_HOC_LIMIT, parameters: dict | None = None) -> DataFrame:
    """Run analyst SQL over registered views, capped at ``limit`` rows
    (``None`` for no cap). ``:name`` in the text stands for a value of
    ``parameters``, whatever characters it has. Errors are raised, not returned."""
    df = spark.sql(sql, args=parameters)
    return df.limit(limit) if limit is not None else df


def filter_performance(
    wh: Warehouse,
    brand: str | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    name_contains: str | None = None,
    min_roas: float | None = None,
    region: str | None = None,
) -> DataFrame:
    """Rows of the wide ad view meeting every given condition. The name test
    ignores ASCII letter case; the date range is inclusive and reaches the
    fact scan as a pushed-down filter."""
    ads = wh.ads()
    if date_from is not None or date_to is not None:
        ads = in_period(ads, date_from, date_to)
    if brand is not None:
        ads = ads.filter(F.col("brand") == brand)
    if region is not None:
        ads = ads.filter(F.col("region") == region)
    if name_contains is not None:
        import re

        ads = ads.filter(F.col("campaign_name").rlike("(?i)" + re.escape(name_contains)))
    if min_roas is not None:
        ads = ads.filter(F.col("roas") >= F.lit(min_roas))
    sales = wh.sales()
    if date_from is not None or date_to is not None:
        sales = in_period(sales, date_from, date_to)
    sliced = Warehouse(
        dim_date=lambda: wh.dim_date,
        dim_campaign=lambda: wh.dim_campaign,
        dim_channel=lambda: wh.dim_channel,
        fact_campaign_performance=lambda: wh.fact_campaign_performance,
        fact_sales=lambda: wh.fact_sales,
        ad_detail=ads,
        sales_detail=sales,
    )
    return views.flexible_performance(sliced)


def historical_roas(wh: Warehouse, region: str | None = None) -> DataFrame:
    """Historical spend, value, ROAS (3 decimals) and ROI (1 decimal) per
    brand and region with spend above 0, summed from the KPI summary; its
    store revenue keeps the summary's fan-out."""
    kpi = views.kpi_summary(wh)
    if region is not None:
        kpi = kpi.filter(F.col("region") == region)
    agg = kpi.groupBy("brand", "region").agg(
        F.sum("total_spend_inr").alias("historical_spend_inr"),
        F.sum("total_conversion_value_inr").alias("historical_conversion_value_inr"),
        F.sum("shopify_revenue_inr").alias("shopify_revenue_inr"),
    ).filter(F.col("historical_spend_inr") > 0)
    s, v = F.col("historical_spend_inr"), F.col("historical_conversion_value_inr")
    return agg.select(
        "brand",
        "region",
        "historical_spend_inr",
        "historical_conversion_value_inr",
        round_half_up(v / s, 3).alias("historical_roas"),
        round_half_up((v - s) * 100 / s, 1).alias("historical_roi_pct"),
        "shopify_revenue_inr",
    )


def list_brands(wh: Warehouse) -> DataFrame:
    """Brands with ad rows, numbered in code-point order."""
    brands = wh.ads().select("brand").distinct()
    return brands.select(F.row_number().over(Window.orderBy("brand")).cast("int").alias("position"), "brand")


# Flag kinds of anomaly requests and the flags they select.
FLAG_KINDS = {"Unusual Spend": ("is_unusual_spend",), "Unusual CPC": ("is_unusual_cpc",), "Either": ("is_unusual_spend", "is_unusual_cpc")}
ALL_BRANDS = "All brands"
ALERT_LIMIT = 100

ALERT_COLUMNS = (
    "date_id", "brand", "campaign_name", "region", "spend_inr", "cpc_inr", "roas",
    "is_unusual_spend", "is_unusual_cpc", "alert_type",
)


def _alert_rows(wh: Warehouse) -> DataFrame:
    rows = wh.ads().filter((F.col("is_unusual_spend") == 1) | (F.col("is_unusual_cpc") == 1))
    return rows.select(
        "date_id",
        "brand",
        "campaign_name",
        "region",
        round_half_up(F.col("spend_inr"), 2).alias("spend_inr"),
        round_half_up(F.col("cpc_inr"), 2).alias("cpc_inr"),
        round_half_up(F.col("roas"), 3).alias("roas"),
        "is_unusual_spend",
        "is_unusual_cpc",
        F.when(F.col("is_unusual_spend") == 1, F.lit("spend")).otherwise(F.lit("cpc")).alias("alert_type"),
    )


def _offered(rows: DataFrame) -> DataFrame:
    """Each flagged row once per ``flag_type`` and ``brand_filter`` it satisfies."""
    kinds = F.array(
        *[
            F.when(F.col(flags[0]) == 1 if len(flags) == 1 else F.lit(True), F.lit(kind))
            for kind, flags in FLAG_KINDS.items()
        ]
    )
    return (
        rows.withColumn("flag_type", F.explode(F.array_compact(kinds)))
        .withColumn("brand_filter", F.explode(F.array(F.col("brand"), F.lit(ALL_BRANDS))))
    )


def alert_order() -> list:
    """Highest rounded spend first, then date, name, region, CPC and ROAS."""
    return [F.desc("spend_inr"), F.asc("date_id"), F.asc("campaign_name"), F.asc("region"), F.asc("cpc_inr"), F.asc("roas")]


def anomaly_alerts(wh: Warehouse, kind: str, brand: str | None = None, limit: int | None = ALERT_LIMIT) -> DataFrame:
    """Flagged ad rows of one kind ('Unusual Spend', 'Unusual CPC',
    'Either'), optionally for one brand, highest rounded spend first."""
    rows = _alert_rows(wh)
    flags = FLAG_KINDS[kind]
    cond = F.lit(False)
    for f in flags:
        cond = cond | (F.col(f) == 1)
    rows = rows.filter(cond)
    if brand is not None and brand != ALL_BRANDS:
        rows = rows.filter(F.col("brand") == brand)
    rows = rows.orderBy(*alert_order())
    return rows.limit(limit) if limit is not None else rows


def anomaly_alerts_of_month(wh: Warehouse, requests: DataFrame, month: dt.date) -> DataFrame:
    """All flagged rows of the calendar month of ``month`` that match each saved
    request. Requests are few and flagged rows rare, so each row is offered to
    its selectors and joined with the requests by them."""
    rows = _offered(_alert_rows(wh).filter(F.trunc("date_id", "month") == F.lit(month.replace(day=1))))
    return requests.join(rows, ["flag_type", "brand_filter"]).select("request_id", *ALERT_COLUMNS)


def anomaly_alerts_for_requests(wh: Warehouse, requests: DataFrame, limit: int = ALERT_LIMIT) -> DataFrame:
    """The top ``limit`` alert rows for every saved request.

    Requests only differ by (flag_type, brand_filter), so each flagged row is
    offered to the few selectors it satisfies (its own brand or all brands,
    its flag kinds or either), the best ``limit`` rows are kept per selector
    (each task pre-selects its own best rows before the shuffle), and
    requests pick up their selector's rows by an equi-join.
    """
    offered = _offered(_alert_rows(wh))
    selectors = requests.select("flag_type", "brand_filter").distinct()
    wanted = offered.join(selectors, ["flag_type", "brand_filter"], "left_semi")
    order = Window.partitionBy("flag_type", "brand_filter").orderBy(*alert_order())
    best = wanted.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= limit).drop("_n")
    out = requests.select("request_id", "flag_type", "brand_filter").join(best, ["flag_type", "brand_filter"], "inner")
    return out.select("request_id", *ALERT_COLUMNS)


def anomaly_digest(wh: Warehouse, brand: str | None = None, top: int | None = None) -> DataFrame:
    """Flagged rows and their spend per brand and region, ranked by flagged
    spend (ties by brand, region). ``top`` keeps only the first groups."""
    rows = wh.ads().filter((F.col("is_unusual_spend") == 1) | (F.col("is_unusual_cpc") == 1))
    if brand is not None and brand != ALL_BRANDS:
        rows = rows.filter(F.col("brand") == brand)
    agg = rows.groupBy("brand", "region").agg(
        F.count(F.lit(1)).alias("flagged_rows"),
        F.sum("is_unusual_spend").cast("long").alias("unusual_spend_rows"),
        F.sum("is_unusual_cpc").cast("long").alias("unusual_cpc_rows"),
        F.sum("spend_inr").alias("flagged_spend_inr"),
    )
    order = [F.desc("flagged_spend_inr"), F.asc("brand"), F.asc("region")]
    ranked = agg.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("rank", "brand", "region", "flagged_rows", "unusual_spend_rows", "unusual_cpc_rows", "flagged_spend_inr")


def flagged_campaigns(wh: Warehouse, year: int | None = None, month: int | None = None) -> DataFrame:
    """Campaigns (brand and name) with any flagged row, with counts and
    flagged spend."""
    rows = wh.ads()
    if year is not None:
        rows = rows.filter(F.year("date_id") == year)
    if month is not None:
        rows = rows.filter(F.month("date_id") == month)
    flagged = (F.col("is_unusual_spend") == 1) | (F.col("is_unusual_cpc") == 1)
    agg = rows.filter(flagged).groupBy("brand", "campaign_name").agg(
        F.sum("is_unusual_spend").cast("long").alias("unusual_spend_rows"),
        F.sum("is_unusual_cpc").cast("long").alias("unusual_cpc_rows"),
        F.count(F.lit(1)).alias("flagged_rows"),
        F.sum("spend_inr").alias("flagged_spend_inr"),
    )
    return agg


# ---------------------------------------------------------------------------
# questions


def _month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def previous_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The whole calendar month before the one containing ``as_of``."""
    first = as_of.replace(day=1) - dt.timedelta(days=1)
    return _month_range(first.year, first.month)


def previous_quarter(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The whole calendar quarter before the one containing ``as_of``."""
    q_start = dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    end = q_start - dt.timedelta(days=1)
    start = dt.date(end.year, 3 * ((end.month - 1) // 3) + 1, 1)
    return start, end


def _in_period(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return in_period(df, start, end)


def _best(df: DataFrame, metric: str, key: str, highest: bool) -> DataFrame:
    order = F.desc_nulls_last(metric) if highest else F.asc_nulls_last(metric)
    return df.orderBy(order, F.asc(key)).limit(1)


def worst_cpc_campaign(wh: Warehouse, year: int, month: int) -> DataFrame:
    """Campaign name with the highest cost per click in one month."""
    start, end = _month_range(year, month)
    agg = _in_period(wh.ads(), start, end).groupBy("campaign_name").agg(
        F.sum("spend_inr").alias("total_spend"), F.sum("clicks").alias("total_clicks")
    )
    agg = agg.withColumn("cpc", ratio_or_null(F.col("total_spend"), F.col("total_clicks")))
    return _best(agg, "cpc", "campaign_name", highest=True)


def region_summary(wh: Warehouse, region: str) -> DataFrame:
    """Ad totals and rounded ratios for one region over all brands and months."""
    kpi = views.kpi_summary(wh).filter(F.col("region") == region)
    agg = kpi.groupBy("region").agg(
        F.sum("total_spend_inr").alias("total_spend_inr"),
        F.sum("total_impressions").alias("total_impressions"),
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("total_purchases").alias("total_purchases"),
        F.sum("total_conversion_value_inr").alias("total_conversion_value_inr"),
    )
    r = views.view_ratios()
    return agg.select(
        "*",
        r["agg_ctr_pct"].alias("ctr_pct"),
        r["agg_cpc_inr"].alias("cpc_inr"),
        r["agg_cpm_inr"].alias("cpm_inr"),
        r["agg_roas"].alias("roas"),
        r["agg_roi_pct"].alias("roi_pct"),
    )


def _brand_totals(wh: Warehouse) -> DataFrame:
    return wh.ads().groupBy("brand").agg(
        F.sum("spend_inr").alias("total_spend"),
        F.sum("conversion_value_inr").alias("total_conversion_value"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("impressions").alias("total_impressions"),
    )


def best_roas_brand(wh: Warehouse) -> DataFrame:
    """Brand with the highest overall ROAS."""
    agg = _brand_totals(wh).withColumn("roas", ratio_or_null(F.col("total_conversion_value"), F.col("total_spend")))
    return _best(agg, "roas", "brand", highest=True).select("brand", "total_spend", "total_conversion_value", "roas")


def lowest_cpc_brand(wh: Warehouse) -> DataFrame:
    """Brand with the lowest overall cost per click."""
    agg = _brand_totals(wh).withColumn("cpc", ratio_or_null(F.col("total_spend"), F.col("total_clicks")))
    return _best(agg, "cpc", "brand", highest=False).select("brand", "total_spend", "total_clicks", "cpc")


def ctr_by_brand(wh: Warehouse) -> DataFrame:
    """Click-through rate (percent, 4 decimals) for each brand."""
    agg = _brand_totals(wh)
    ctr = round_half_up(ratio_or_null(F.col("total_clicks") * 100, F.col("total_impressions")), 4)
    return agg.select("brand", "total_impressions", "total_clicks", ctr.alias("ctr_pct"))


def month_spend_vs_revenue(wh: Warehouse, year: int, month: int, by: tuple[str, ...] = ("region",)) -> DataFrame:
    """Ad spend against store revenue in one month, each sale counted once,
    grouped by ``by`` (each side by its own attributes)."""
    start, end = _month_range(year, month)
    ranged = Warehouse(
        dim_date=lambda: wh.dim_date,
        dim_campaign=lambda: wh.dim_campaign,
        dim_channel=lambda: wh.dim_channel,
        fact_campaign_performance=lambda: wh.fact_campaign_performance,
        fact_sales=lambda: wh.fact_sales,
        ad_detail=_in_period(wh.ads(), start, end),
        sales_detail=_in_period(wh.sales(), start, end),
    )
    out = views.spend_vs_sales(ranged, by)
    return out.select(*by, "ad_spend_inr", "store_revenue_inr", "store_net_revenue_inr")


def top_campaigns_by_value(wh: Warehouse, n: int = 5) -> DataFrame:
    """The ``n`` campaign names with the most conversion value."""
    from adlytics.operators.reports import top_n

    agg = wh.ads().groupBy("campaign_name").agg(
        F.sum("conversion_value_inr").alias("total_conversion_value"), F.sum("spend_inr").alias("total_spend")
    )
    ranked = top_n(agg, n, [F.desc("total_conversion_value"), F.asc("campaign_name")])
    return ranked.select("rank", "campaign_name", "total_conversion_value", "total_spend")


def lowest_roi_region(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Region with the lowest ROI (percent) in the quarter before ``as_of``."""
    start, end = previous_quarter(as_of)
    agg = _in_period(wh.ads(), start, end).groupBy("region").agg(
        F.sum("spend_inr").alias("total_spend"), F.sum("conversion_value_inr").alias("total_conversion_value")
    )
    s, v = F.col("total_spend"), F.col("total_conversion_value")
    agg = agg.withColumn("roi_pct", ratio_or_null((v - s) * 100, s))
    return _best(agg, "roi_pct", "region", highest=False)


def mom_spend_trend(wh: Warehouse, brand: str) -> DataFrame:
    """Monthly spend of one brand with the previous calendar month and the
    change."""
    return monthly_spend_change(wh.ads().filter(F.col("brand") == brand))


def most_purchases_campaign(wh: Warehouse, year: int, month: int) -> DataFrame:
    """Campaign name with the most purchases in one month."""
    start, end = _month_range(year, month)
    agg = _in_period(wh.ads(), start, end).groupBy("campaign_name").agg(
        F.sum("purchases").alias("total_purchases"), F.sum("spend_inr").alias("total_spend")
    )
    return _best(agg, "total_purchases", "campaign_name", highest=True)


def best_roas_campaign(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """Campaign name with the highest ROAS in the month before ``as_of``."""
    start, end = previous_month(as_of)
    agg = _in_period(wh.ads(), start, end).groupBy("campaign_name").agg(
        F.sum("spend_inr").alias("total_spend"), F.sum("conversion_value_inr").alias("total_conversion_value")
    )
    agg = agg.withColumn("roas", ratio_or_null(F.col("total_conversion_value"), F.col("total_spend")))
    return _best(agg, "roas", "campaign_name", highest=True)


def campaign_detail(wh: Warehouse, name: str, by: tuple[str, ...] = ("region",)) -> DataFrame:
    """One campaign name's spend, value and ROAS (4 decimals), by ``by``."""
    agg = wh.ads().filter(F.col("campaign_name") == name).groupBy(*by).agg(
        F.sum("spend_inr").alias("total_spend"), F.sum("conversion_value_inr").alias("total_conversion_value")
    )
    return agg.withColumn(
        "roas", round_half_up(ratio_or_null(F.col("total_conversion_value"), F.col("total_spend")), 4)
    )


def approx_active_campaigns(wh: Warehouse, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct campaign names per brand and month (HyperLogLog++
    sketches merged per group; the sketch size is fixed, whatever the row
    count)."""
    rows = wh.ads().withColumn("m", month_start(F.col("date_id")))
    agg = rows.groupBy("brand", "m").agg(
        F.approx_count_distinct("campaign_name", rsd=relative_error).cast("double").alias("approx_active_campaigns")
    )
    return agg.select(
        "brand", F.year("m").cast("int").alias("year"), F.month("m").cast("int").alias("month"), "approx_active_campaigns"
    )


def exact_active_campaigns(wh: Warehouse) -> DataFrame:
    """Exact distinct campaign names per brand and month."""
    rows = wh.ads().withColumn("m", month_start(F.col("date_id")))
    agg = rows.groupBy("brand", "m").agg(F.countDistinct("campaign_name").alias("active_campaigns"))
    return agg.select("brand", F.year("m").cast("int").alias("year"), F.month("m").cast("int").alias("month"), "active_campaigns")
