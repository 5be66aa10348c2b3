"""Dashboard measure and report-dataset jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import measures, reports, restatement
from adlytics.operators.dashboard import dashboard_breakdowns
from adlytics.plans.common import ADS, SALES, default_output_root, load_star_schema, request_table, warehouse
from adlytics.sources.exports import ad_export, shop_export


def measures_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen base measures per calendar month of the date dimension."""
    return measures.measures_by_month(warehouse(spark, source_dir))


def measures_by_slicer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen base measures under each saved dashboard filter setting."""
    return measures.measures_by_slicer(warehouse(spark, source_dir), request_table(spark, source_dir, "slicer_states"))


def spend_measures_by_slicer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, regional share and monthly change under each saved filter setting."""
    return measures.spend_measures_by_slicer(warehouse(spark, source_dir), request_table(spark, source_dir, "slicer_states"))


def dashboard_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the warehouse once, then fill every breakdown of the dashboard pages
    from the stored tables under each saved filter setting."""
    stored, _ = load_star_schema(spark, source_dir, root or default_output_root(spark, "warehouse"))
    return dashboard_breakdowns(stored, request_table(spark, source_dir, "slicer_states"))


def late_data_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each report month's spend and sales grew as late files arrived, to
    tell when a reported month is final."""
    return restatement.late_data_restatement(ad_export(spark, source_dir), shop_export(spark, source_dir))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row executive summary with the month-earlier spend change."""
    return measures.executive_kpis(warehouse(spark, source_dir))


def monthly_spend_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per month with the previous calendar month and the change."""
    return measures.monthly_spend_change(warehouse(spark, source_dir, ADS).ads())


def region_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign region's share of all ad spend."""
    return reports.region_spend_share(warehouse(spark, source_dir, ADS))


def brand_region_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's share of its brand's ad spend."""
    return reports.brand_region_spend_share(warehouse(spark, source_dir, ADS))


def brand_month_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per brand and month: spend, ROAS, store revenue, share and change."""
    return reports.brand_month_scorecard(warehouse(spark, source_dir))


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ad spend and conversions."""
    return reports.daily_trend(warehouse(spark, source_dir, ADS))


def top_campaigns_by_spend(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The campaign names with the most spend, with conversions and ROAS."""
    return reports.top_campaigns_by_spend(warehouse(spark, source_dir, ADS), n)


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and conversion value by campaign status."""
    return reports.status_breakdown(warehouse(spark, source_dir, ADS))


def brand_spend_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad spend by brand."""
    return reports.brand_spend_mix(warehouse(spark, source_dir, ADS))


def region_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-region spend, share, conversions, CPC, CTR and ROAS."""
    return reports.region_matrix(warehouse(spark, source_dir, ADS))


def channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store gross and net revenue by sales channel."""
    return reports.channel_revenue(warehouse(spark, source_dir, SALES))


def brand_drill_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-brand status, region and channel breakdowns."""
    return reports.brand_drill_through(warehouse(spark, source_dir))


def top_campaigns_by_conversions(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The campaign names with the most conversions, with CTR and conversion rate."""
    return reports.top_campaigns_by_conversions(warehouse(spark, source_dir, ADS), n)


def campaign_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, conversions and ROI for every campaign name."""
    return reports.campaign_efficiency(warehouse(spark, source_dir, ADS))


def audience_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row audience card: conversion rate, CPM and CTR."""
    return reports.audience_kpis(warehouse(spark, source_dir, ADS))


def selected_measures(
    spark: SparkSession,
    source_dir: str,
    names: tuple[str, ...] = ("total_spend", "total_conversions", "cpc", "roas", "spend_share"),
    by: tuple[str, ...] = ("brand", "year", "month"),
    **filters,
) -> DataFrame:
    """Any measures by any dimension columns under any filters; by default how each
    brand did in India per month of the first quarter of 2026, and what share of its
    spend went there."""
    chosen = filters or {"region": "India", "date_from": dt.date(2026, 1, 1), "date_to": dt.date(2026, 3, 31)}
    return measures.measures(warehouse(spark, source_dir), names, by, **chosen)
