"""Cleaned exports are stored one by one, and facts only for jobs that need them."""

import pytest
from pyspark.sql import functions as F
from adlytics.operators.cleaning import clean_ads, clean_sales
from adlytics.operators.insights import register_views
from adlytics.operators.warehouse import build_warehouse
from adlytics.plans import  insight_jobs, report_jobs, warehouse_jobs
from adlytics.sources.warehouse_store import write_fact
from builders import MICRO_ADS, MICRO_SALES, ad_rows, shop_rows


def _sales_only(spark, folder) -> str:
    shop_rows(spark, MICRO_SALES).write.parquet(str(folder / "shop_export.parquet"))
    return str(folder)


def _ads_only(spark, folder, extra=()) -> str:
    ad_rows(spark, [*MICRO_ADS, *extra]).write.parquet(str(folder / "ad_export.parquet"))
    return str(folder)


def test_channels_need_no_ads(spark, tmp_path):
    channels = warehouse_jobs.dim_channel(spark, _sales_only(spark, tmp_path)).collect()
    assert sorted(r.channel_id for r in channels) == list(range(1, len(channels) + 1)) and channels


def test_the_audience_card_needs_no_sales(spark, tmp_path):
    assert report_jobs.audience_kpis(spark, _ads_only(spark, tmp_path)).count() == 1


def test_returns_need_no_ads(spark, tmp_path):
    insight_jobs.returns_by_sale_month(spark, _sales_only(spark, tmp_path)).collect()


def test_facts_have_the_cleaned_metrics_and_lie_by_month(spark, tmp_path):
    # made up for the test: endless amounts, whose ratios are judged before they become 0
    endless = [("brand a", "03-01-2026", f"c{i}", "ACTIVE", "india", *x) for i, x in enumerate((("5", "1", "1", "1", "inf"), ("inf", "1", "1", "1", "9")))]
    folder = _ads_only(spark, tmp_path, endless)
    facts = warehouse_jobs.fact_campaign_performance(spark, folder)
    assert all("/report_month=" in x for x in facts.inputFiles() if "/ad_facts" in x) and any("/ad_facts" in x for x in facts.inputFiles())
    keyed = facts.join(warehouse_jobs.dim_campaign(spark, folder), "campaign_id").withColumnRenamed("date_id", "date")
    cleaned = clean_ads(spark.read.parquet(f"{folder}/ad_export.parquet"))
    rows = lambda df: sorted(map(str, df.select(*cleaned.columns).collect()))
    assert rows(keyed) == rows(cleaned)
    assert facts.select(F.count_distinct("perf_id")).first()[0] == cleaned.count()


def test_the_region_matrix_needs_no_sales(spark, tmp_path):
    assert report_jobs.region_matrix(spark, _ads_only(spark, tmp_path)).count() > 0


def test_sql_builds_only_the_tables_it_names(spark):
    class Asked(Exception):
        pass

    def asked():
        raise Asked

    wh = build_warehouse(clean_ads(ad_rows(spark, MICRO_ADS)), clean_sales(shop_rows(spark, MICRO_SALES)), key_ads=lambda *_: asked())
    assert register_views(wh, "SELECT * FROM KPI_Summary") == ["kpi_summary"]
    with pytest.raises(Asked):
        register_views(wh, "SHOW VIEWS")


def test_facts_are_written_without_another_shuffle(spark, tmp_path):
    days = spark.range(9).selectExpr("date_add(date'2026-01-28', int(id)) AS date_id")
    write_fact(days, str(tmp_path / "fact"))
    stored = spark.read.parquet(str(tmp_path / "fact"))
    assert stored.count() == 9 and len(stored.inputFiles()) >= days.rdd.getNumPartitions()
