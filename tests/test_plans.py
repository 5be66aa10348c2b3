"""Physical plans: no Python UDFs, no single-partition exchange over fact
rows, filters pushed into the scan."""

import pytest

from adlytics.operators.cleaning import clean_ad_stages
from adlytics.operators.warehouse import build_fact_campaign
from adlytics.sources.exports import ad_export


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_deduplicated_in_parallel_and_before_the_shuffle(spark, small_dir):
    plan = _plan(clean_ad_stages(ad_export(spark, small_dir)).deduplicated)
    exchanges = [line for line in plan.splitlines() if " Exchange " in line]
    assert len(exchanges) == 1 and "hashpartitioning" in exchanges[0]
    assert "HashAggregate" in plan.split(exchanges[0])[1]


def test_date_filter_reaches_scan_of_stored_fact(spark, small_dir, tmp_path):
    import datetime as dt

    from adlytics.operators import insights
    from adlytics.plans.warehouse_jobs import load_warehouse
    from adlytics.sources.warehouse_store import read_warehouse

    root = str(tmp_path / "wh")
    load_warehouse(spark, small_dir, root)
    wh = read_warehouse(spark, root)
    df = insights.filter_performance(wh, brand="Brand A", date_from=dt.date(2026, 1, 1), date_to=dt.date(2026, 1, 31))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id" in plan
    fact_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "report_month" in line]
    assert fact_scans and all("PartitionFilters: [isnotnull(report_month" in line for line in fact_scans)


def test_campaign_keys_are_joined_by_numbers(spark):
    # made up for the test: the second campaign has the texts of the first in another order
    campaigns = spark.createDataFrame([(1, "a", "b", "c", "d"), (2, "b", "a", "c", "d")], "campaign_id long, brand string, campaign_name string, status string, region string")
    ads = campaigns.selectExpr("brand", "campaign_name", "status", "region", "date'2026-01-01' AS date", "campaign_id * 10.0D AS spend_inr")
    facts = build_fact_campaign(ads, campaigns.hint("merge"), ["spend_inr"])
    exchanges = [line for line in _plan(facts).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and all("(campaign_1#" in line for line in exchanges)
    assert sorted((r.campaign_id, r.spend_inr) for r in facts.collect()) == [(1, 10.0), (2, 20.0)]
