"""Edge cases of dedup, budget split, z-scores, checks and slicers."""

import datetime as dt
import re

from pyspark.sql import functions as F

from adlytics.operators import checks, measures
from adlytics.operators.allocation import split_budget
from adlytics.operators.cleaning import clean_ad_stages, zscore_flags
from adlytics.operators.warehouse import build_warehouse
from adlytics.operators.cleaning import clean_shop_stages
from adlytics.operators.cleaning import ad_dedup_projection, first_arrivals
from builders import MICRO_ADS, MICRO_SALES, ad_rows, shop_rows


def test_dedup_compares_missing_and_values(spark):
    rows = [
        ("brand a", "01-01-2026", "x", "Active", "india", "100", "1000", "NaN", "1", "10"),
        ("brand a", "01-01-2026", "x", "Active", "india", " 100.00 ", "1e3", "null", "1", "10"),
        ("BRAND A", "01-01-2026", "x", "Active", "india", "100", "1000", "NaN", "1", "10"),
        ("brand a", "01-01-2026", "x", "Active", "india", "100", "1000", "NAN", "1", "10"),
    ]
    stages = clean_ad_stages(ad_rows(spark, rows))
    # rows 1 and 2 are equal by value and by missing cells; case and junk differ
    assert stages.deduplicated.count() == 3
    assert stages.clean.count() == 3


def test_repeat_in_later_file_is_a_duplicate(spark):
    first = ad_rows(spark, MICRO_ADS[:3], export_file="a.csv")
    later = ad_rows(spark, MICRO_ADS[:1], export_file="b.csv", loaded_at=dt.datetime(2026, 3, 1))
    assert clean_ad_stages(first.unionByName(later)).deduplicated.count() == 2


def test_zscore_constant_column_flags_nothing(spark):
    df = spark.createDataFrame([(100.0,)] * 5, "spend_inr double")
    assert zscore_flags(df, {"spend_inr": "f"}).agg(F.sum("f")).first()[0] == 0


def test_zscore_flags_the_outlier(spark):
    df = spark.createDataFrame([(100.0,)] * 9 + [(0.0,)], "spend_inr double")
    got = [r.f for r in zscore_flags(df, {"spend_inr": "f"}).orderBy("spend_inr").collect()]
    assert got == [1] + [0] * 9


def _split(spark, rows, budget):
    df = spark.createDataFrame(
        [(0, budget, b, r, roas, roi) for b, r, roas, roi in rows],
        "req int, budget long, brand string, region string, historical_roas double, historical_roi_pct double",
    )
    return {(r.brand, r.region): r.amount_inr for r in split_budget(df, "req", "budget").collect()}


def test_equal_weights_share_the_leftover(spark):
    got = _split(spark, [("A", "x", 1.5, 10.0), ("B", "x", 1.5, 10.0), ("C", "x", 1.5, 10.0)], 10_000)
    assert sorted(got.values(), reverse=True) == [3334, 3333, 3333]
    assert got[("A", "x")] == 3334


def test_all_negative_roi_allocates_nothing(spark):
    got = _split(spark, [("A", "x", 0.5, -50.0), ("B", "y", 0.2, -80.0)], 10_000)
    assert set(got.values()) == {0}


def test_constraint_check_detects_violations(spark):
    ads = clean_ad_stages(ad_rows(spark, MICRO_ADS)).clean
    sales = clean_shop_stages(shop_rows(spark, MICRO_SALES)).clean
    wh = build_warehouse(ads, sales)
    clean = {r.constraint_name: r.violations for r in checks.constraint_check(wh).collect()}
    assert set(clean.values()) == {0}
    orphan = wh.fact_campaign_performance.withColumn(
        "campaign_id", F.when(F.col("perf_id") == wh.fact_campaign_performance.agg(F.min("perf_id")).first()[0], F.lit(999)).otherwise(F.col("campaign_id"))
    )
    repeated = wh.dim_channel.unionByName(wh.dim_channel.limit(1))
    broken = wh.__class__(wh.dim_date, wh.dim_campaign, repeated, orphan, wh.fact_sales)
    got = {r.constraint_name: r.violations for r in checks.constraint_check(broken).collect()}
    assert got["fk:fact_campaign_performance.campaign_id"] == 1
    assert got["pk:dim_channel.channel_id"] == 2


def test_slicers_filter_ads_and_sales_separately(spark):
    ads = clean_ad_stages(ad_rows(spark, MICRO_ADS)).clean
    sales = clean_shop_stages(shop_rows(spark, MICRO_SALES)).clean
    wh = build_warehouse(ads, sales)
    slicers = spark.createDataFrame(
        [
            (1, None, None, "Brand B", None, None, None),
            (2, dt.date(2026, 1, 1), dt.date(2026, 1, 31), None, "India", None, "Online Store"),
            (3, dt.date(2026, 3, 1), dt.date(2026, 1, 1), None, None, None, None),
            (4, None, None, None, None, None, None),
        ],
        "slicer_id long, date_from date, date_to date, brand string, region string, status string, sales_channel string",
    )
    got = {r.slicer_id: r for r in measures.measures_by_slicer(wh, slicers).collect()}
    # brand does not reach sales: all store revenue stays
    assert (got[1].total_spend, got[1].total_shopify_revenue) == (2000.0, 3000.0)
    assert (got[2].total_spend, got[2].total_shopify_revenue) == (300.0, 1700.0)
    assert (got[3].total_spend, got[3].total_shopify_revenue, got[3].roas) == (0.0, 0.0, 0.0)
    assert got[4].total_spend == 2800.0


def test_arrivals_are_compared_by_hashes(spark):
    twice = ad_rows(spark, MICRO_ADS).union(ad_rows(spark, MICRO_ADS[:3], "ads_2.csv"))
    arrivals = first_arrivals(ad_dedup_projection(twice, carry=("loaded_at",)), "amount_spent_inr")
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)", arrivals._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("campaign_name" in x for x in keys)
    assert arrivals.count() == 7
