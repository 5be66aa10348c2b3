"""Analysis-app jobs: ad-hoc SQL, filtered detail, budget split, anomaly
lists and the business questions, with the app's usual parameters as
defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import allocation, campaigns, insights, store
from adlytics.plans.common import ADS, SALES, request_table, warehouse

# A typical analyst question: spend, value and ROAS per brand and region.
DEFAULT_AD_HOC_SQL = """
SELECT brand, region,
       SUM(total_spend_inr) AS spend_inr,
       SUM(total_conversion_value_inr) AS conversion_value_inr,
       ROUND(SUM(total_conversion_value_inr) / NULLIF(SUM(total_spend_inr), 0), 4) AS roas
FROM kpi_summary
GROUP BY brand, region
ORDER BY spend_inr DESC, brand, region
"""


def ad_hoc_sql(
    spark: SparkSession, source_dir: str, sql: str = DEFAULT_AD_HOC_SQL, limit: int | None = insights.AD_HOC_LIMIT, parameters: dict | None = None
) -> DataFrame:
    """Run analyst SQL over the warehouse tables and views (at most ``limit`` rows),
    with named parameters."""
    insights.register_views(warehouse(spark, source_dir), f"{sql} {parameters or ''}")
    return insights.run_sql(spark, sql, limit, parameters)


def filter_performance(
    spark: SparkSession,
    source_dir: str,
    brand: str = "Brand A",
    date_from: dt.date = dt.date(2026, 1, 1),
    date_to: dt.date = dt.date(2026, 1, 31),
    name_contains: str = "tof",
    min_roas: float = 1.0,
) -> DataFrame:
    """Wide ad view rows of one brand, date range, name pattern and minimum ROAS."""
    return insights.filter_performance(warehouse(spark, source_dir), brand, date_from, date_to, name_contains, min_roas)


def historical_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Historical spend, value, ROAS and ROI per brand and region."""
    return insights.historical_roas(warehouse(spark, source_dir))


def allocate_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROAS-weighted split of every saved budget request."""
    return allocation.allocate_requests(warehouse(spark, source_dir), request_table(spark, source_dir, "budget_requests"))


def budget_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """What past months' spend would have returned, split by earlier results."""
    return allocation.budget_backtest(warehouse(spark, source_dir, ADS))


def list_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands with ad rows, in code-point order."""
    return insights.list_brands(warehouse(spark, source_dir, ADS))


def anomaly_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top flagged ad rows for every saved alert request."""
    return insights.anomaly_alerts_for_requests(warehouse(spark, source_dir), request_table(spark, source_dir, "alert_requests"))


def anomaly_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged rows and spend per brand and region, ranked."""
    return insights.anomaly_digest(warehouse(spark, source_dir, ADS))


def flagged_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns with flagged rows, with counts."""
    return insights.flagged_campaigns(warehouse(spark, source_dir, ADS))


def worst_cpc_campaign(spark: SparkSession, source_dir: str, year: int = 2026, month: int = 1) -> DataFrame:
    """Campaign with the highest cost per click in a month (January 2026)."""
    return insights.worst_cpc_campaign(warehouse(spark, source_dir, ADS), year, month)


def region_summary(spark: SparkSession, source_dir: str, region: str = "India") -> DataFrame:
    """Ad totals and ratios for one region (India)."""
    return insights.region_summary(warehouse(spark, source_dir), region)


def best_roas_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand with the highest overall ROAS."""
    return insights.best_roas_brand(warehouse(spark, source_dir, ADS))


def month_spend_vs_revenue(spark: SparkSession, source_dir: str, year: int = 2026, month: int = 1) -> DataFrame:
    """Spend against store revenue by region in a month (January 2026)."""
    return insights.month_spend_vs_revenue(warehouse(spark, source_dir), year, month)


def top_campaigns_by_value(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Campaign names with the most conversion value."""
    return insights.top_campaigns_by_value(warehouse(spark, source_dir, ADS), n)


def lowest_roi_region(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Region with the lowest ROI in the quarter before a day."""
    return insights.lowest_roi_region(warehouse(spark, source_dir, ADS), as_of)


def ctr_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click-through rate per brand."""
    return insights.ctr_by_brand(warehouse(spark, source_dir, ADS))


def mom_spend_trend(spark: SparkSession, source_dir: str, brand: str = "Brand A") -> DataFrame:
    """Monthly spend of one brand with previous month and change."""
    return insights.mom_spend_trend(warehouse(spark, source_dir, ADS), brand)


def most_purchases_campaign(spark: SparkSession, source_dir: str, year: int = 2026, month: int = 2) -> DataFrame:
    """Campaign with the most purchases in a month (February 2026)."""
    return insights.most_purchases_campaign(warehouse(spark, source_dir, ADS), year, month)


def best_roas_campaign(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Campaign with the highest ROAS in the month before a day."""
    return insights.best_roas_campaign(warehouse(spark, source_dir, ADS), as_of)


def lowest_cpc_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand with the lowest overall cost per click."""
    return insights.lowest_cpc_brand(warehouse(spark, source_dir, ADS))


# Cleaned name of the always-on campaign, the usual follow-up subject.
ALWAYS_ON_CAMPAIGN = "Evergreen_Advantage-In 1X | Always On"


def campaign_detail(spark: SparkSession, source_dir: str, name: str = ALWAYS_ON_CAMPAIGN) -> DataFrame:
    """One campaign's spend, value and ROAS by region."""
    return insights.campaign_detail(warehouse(spark, source_dir, ADS), name)


def approx_active_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct campaign names per brand and month."""
    return insights.approx_active_campaigns(warehouse(spark, source_dir, ADS))


def campaign_detail_by_brand(spark: SparkSession, source_dir: str, name: str = ALWAYS_ON_CAMPAIGN) -> DataFrame:
    """One campaign name's spend, value and ROAS by brand and region (the
    follow-up when the same name runs under several brands)."""
    return insights.campaign_detail(warehouse(spark, source_dir, ADS), name, ("brand", "region"))


def anomaly_alerts_by_month(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """For the monthly review: all flagged ad rows of one month per saved request."""
    requests = request_table(spark, source_dir, "alert_requests")
    return insights.anomaly_alerts_of_month(warehouse(spark, source_dir, ADS), requests, month)


def filter_performance_by_region(
    spark: SparkSession,
    source_dir: str,
    brand: str = "Brand A",
    date_from: dt.date = dt.date(2026, 1, 1),
    date_to: dt.date = dt.date(2026, 1, 31),
    region: str = "India",
    min_roas: float = 1.0,
) -> DataFrame:
    """The wide ad view for one brand, region and period from a least ROAS on."""
    sliced = warehouse(spark, source_dir)
    return insights.filter_performance(sliced, brand, date_from, date_to, min_roas=min_roas, region=region)


def campaign_word_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad results by the words of campaign names: which audiences, offers and
    themes pay off across campaigns."""
    return campaigns.campaign_word_performance(warehouse(spark, source_dir, ADS))


def unusual_campaign_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a campaign left its own recent range of spend or cost per click."""
    return campaigns.unusual_campaign_days(warehouse(spark, source_dir, ADS))


def forecast_campaign_roas(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Each campaign's expected return on ad spend in a month, to decide which keep
    their budget, beside what the month brought."""
    return campaigns.forecast_campaign_roas(warehouse(spark, source_dir, ADS), month)


def returns_by_sale_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """What share of a month's sales has come back after each further month."""
    return store.returns_by_sale_month(warehouse(spark, source_dir, SALES))


def spend_sales_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """After how many days a brand's store sales follow its ad spend."""
    return store.spend_sales_lag(warehouse(spark, source_dir))
