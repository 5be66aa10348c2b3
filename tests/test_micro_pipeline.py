"""The worked micro example end to end: cleaning, audit, star schema,
views, measures and the budget split, against hand-computed values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.operators import allocation, insights, measures, quality, reports, views
from adlytics.operators.cleaning import clean_ad_stages, clean_shop_stages
from adlytics.operators.warehouse import build_warehouse
from builders import MICRO_ADS, MICRO_SALES, ad_rows, shop_rows


@pytest.fixture(scope="module")
def micro(spark):
    ads = clean_ad_stages(ad_rows(spark, MICRO_ADS))
    sales = clean_shop_stages(shop_rows(spark, MICRO_SALES))
    return ads, sales, build_warehouse(ads.clean, sales.clean)


def test_ad_stage_counts(micro):
    ads, _, _ = micro
    assert (ads.raw.count(), ads.deduplicated.count(), ads.clean.count()) == (10, 9, 7)
    assert ads.clean.agg(F.sum("metric_recalc_flag")).first()[0] == 3


def test_outlier_flags(micro):
    ads, _, _ = micro
    flagged = ads.clean.filter("is_unusual_spend = 1 or is_unusual_cpc = 1").select("campaign_name", "is_unusual_spend", "is_unusual_cpc").collect()
    assert [tuple(r) for r in flagged] == [("Sale 2X", 1, 1)]


def test_sales_cleaning(micro):
    _, sales, wh = micro
    assert (sales.raw.count(), sales.deduplicated.count(), sales.clean.count()) == (6, 5, 4)
    got = sorted((r.order_id, r.net_revenue_inr) for r in wh.fact_sales.collect())
    assert got == [("5001", 900.0), ("5003", 700.0), ("5004", 800.0), ("Unknown", 500.0)]


def test_numeric_profile(micro):
    ads, sales, _ = micro
    rows = {(r.dataset, r.column_name): r for r in quality.numeric_profile(ads, sales).collect()}
    assert (rows[("ads", "spend_inr")].missing_cells, rows[("ads", "spend_inr")].negative_cells) == (1, 1)
    assert (rows[("ads", "clicks")].missing_cells, rows[("ads", "clicks")].filled_zero_cells) == (0, 1)


def test_quality_report_law(micro):
    ads, sales, _ = micro
    for r in quality.quality_report(ads, sales).collect():
        assert r.raw_rows - r.duplicate_rows - r.invalid_date_rows == r.clean_rows
    ads_row = quality.quality_report(ads, sales).filter("dataset = 'ads'").first()
    assert (ads_row.duplicate_rows, ads_row.duplicate_pct, ads_row.unknown_campaign_names) == (1, 10.0, 1)


def test_dimensions(micro):
    _, _, wh = micro
    dates = {r.date_id: r for r in wh.dim_date.collect()}
    assert len(dates) == 5
    assert (dates[dt.date(2026, 1, 1)].day_of_week, dates[dt.date(2026, 1, 1)].week) == (4, 0)
    assert dates[dt.date(2026, 1, 5)].week == 1
    campaigns = [(r.campaign_id, r.campaign_name, r.region) for r in wh.dim_campaign.orderBy("campaign_id").collect()]
    assert campaigns == [
        (1, "Retarget", "India"),
        (2, "Tof_Broad", "India"),
        (3, "Tof_Broad", "United Kingdom"),
        (4, "Sale 2X", "Canada"),
        (5, "Unknown", "Unknown"),
    ]
    assert wh.dim_channel.count() == 3


def test_kpi_summary_reproduces_fan_out(micro):
    _, _, wh = micro
    rows = {(r.brand, r.region, r.month): r for r in views.kpi_summary(wh).collect()}
    jan = rows[("Brand A", "India", 1)]
    assert (jan.active_campaigns, jan.total_spend_inr, jan.agg_ctr_pct, jan.agg_cpc_inr, jan.agg_roas) == (2, 300.0, 3.0, 3.33, 2.3333)
    assert jan.shopify_revenue_inr == 3000.0
    assert rows[("Brand A", "United Kingdom", 1)].agg_ctr_pct is None
    assert rows[("Brand B", "Unknown", 2)].agg_roas is None
    assert rows[("Brand B", "Canada", 3)].shopify_revenue_inr == 800.0


def test_spend_vs_sales_counts_each_sale_once(micro):
    _, _, wh = micro
    jan = views.spend_vs_sales(wh).filter("brand = 'Brand A' and month = 1").first()
    assert (jan.ad_spend_inr, jan.store_revenue_inr) == (400.0, 2200.0)
    total = views.spend_vs_sales(wh).agg(F.sum("store_revenue_inr")).first()[0]
    assert total == wh.fact_sales.agg(F.sum("total_sales_inr")).first()[0]


def test_region_share(micro):
    _, _, wh = micro
    got = {r.region: r.spend_share for r in reports.region_spend_share(wh).collect()}
    assert got == pytest.approx({"India": 0.25, "Canada": 0.714286, "United Kingdom": 0.035714, "Unknown": 0.0}, abs=1e-6)


def test_month_over_month(micro):
    _, _, wh = micro
    got = {r.month: r.mom_spend_change for r in measures.monthly_spend_change(wh.ads()).collect()}
    assert got == {1: None, 2: 0.0, 3: 4.0}


def test_executive_kpis(micro):
    _, _, wh = micro
    r = measures.executive_kpis(wh).first()
    assert (r.total_spend, r.total_shopify_revenue) == (2800.0, 3000.0)
    assert r.roas == pytest.approx(2.053571, abs=1e-6)
    assert r.roi == pytest.approx(1.053571, abs=1e-6)
    assert r.mom_spend_change == pytest.approx(2.5)


def test_budget_split(micro):
    _, _, wh = micro
    got = {(r.brand, r.region): r.amount_inr for r in allocation.allocate_budget(wh, 500_000).collect()}
    assert got == {("Brand A", "India"): 274215, ("Brand B", "Canada"): 225785, ("Brand A", "United Kingdom"): 0}


def test_filter_pattern_ignores_ascii_case(micro):
    _, _, wh = micro
    rows = insights.filter_performance(wh, name_contains="TOF").select("campaign_name").distinct().collect()
    assert [r[0] for r in rows] == ["Tof_Broad"]


def test_generic_measures(micro):
    _, _, wh = micro
    share = {r.region: r.spend_share for r in measures.measures(wh, ["total_spend", "spend_share"], ["region"], region="India").collect()}
    assert share == {"India": pytest.approx(0.25)}
    brand_b = measures.measures(wh, ["total_shopify_revenue"], brand="Brand B").first()
    assert brand_b.total_shopify_revenue == 3000.0
    brand_b_sales = measures.measures(wh, ["total_shopify_revenue"], brand="Brand B", filter_sales_by_brand=True).first()
    assert brand_b_sales.total_shopify_revenue == 800.0
    monthly = {r.month: r.mom_spend_change for r in measures.measures(wh, ["total_spend", "mom_spend_change"], ["year", "month"]).collect()}
    assert monthly == {1: None, 2: 0.0, 3: 4.0}
    with pytest.raises(ValueError):
        measures.measures(wh, ["total_orders"], ["campaign_name"])
