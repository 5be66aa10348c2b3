"""Inputs and settings that once gave wrong results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.functions.numbers import parse_number
from adlytics.functions.ratios import round_half_up
from adlytics.operators.cleaning import clean_ads, clean_sales
from adlytics.operators.insights import ALERT_COLUMNS, anomaly_alerts, anomaly_alerts_of_month
from adlytics.operators.numbering import number_rows
from adlytics.operators.warehouse import build_warehouse
from adlytics.plans.warehouse_jobs import dim_campaign, dim_channel, fact_campaign_performance, fact_sales
from adlytics.sources.exports import read_shop_export
from adlytics.sources.storage import new_run_dir, path_exists
from adlytics.sources.warehouse_store import read_warehouse, write_warehouse
from builders import MICRO_ADS, MICRO_SALES, ad_rows, shop_rows
from test_csv_exports import SHOP_HEADER, _write


def test_huge_values_are_not_rounded_and_minus_zero_is_zero(spark):
    rows = spark.createDataFrame([("1e30",), ("-0",), ("1.005",)], "x string")
    found = [r[0] for r in rows.select(round_half_up(parse_number("x"), 2)).collect()]
    assert found == [1e30, 0.0, 1.01] and str(found[1]) == "0.0"
    assert str(rows.where("x = '-0'").select(parse_number("x")).first()[0]) == "0.0"


def test_numbers_run_from_one_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_rows(spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("name")), ["name"], "number")
        rows = numbered.orderBy("name").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.number for r in rows] == list(range(1, 5001))


def test_csv_files_of_other_column_order_or_without_a_column_raise(spark, tmp_path):
    _write(tmp_path / "a.csv", SHOP_HEADER, MICRO_SALES)
    _write(tmp_path / "b.csv", SHOP_HEADER[::-1], [r[::-1] for r in MICRO_SALES])
    with pytest.raises(Exception, match="header does not conform"):
        read_shop_export(spark, str(tmp_path), fmt="csv").collect()
    _write(tmp_path / "c.csv", SHOP_HEADER[:-1], [r[:-1] for r in MICRO_SALES])
    with pytest.raises(ValueError, match="orders"):
        read_shop_export(spark, str(tmp_path / "c.csv"), fmt="csv")


def test_failed_lookup_is_not_absence(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, str(tmp_path / "none"))
    with pytest.raises(Exception):
        path_exists(spark, "nosuchstore://host/table")


def test_warehouse_without_ad_rows_is_stored_and_read(spark):
    root = new_run_dir(spark, "empty")
    undated = ad_rows(spark, [r[:1] + ("NAN",) + r[2:] for r in MICRO_ADS])
    write_warehouse(build_warehouse(clean_ads(undated), clean_sales(shop_rows(spark, MICRO_SALES))), root)
    stored = read_warehouse(spark, root)
    assert stored.fact_campaign_performance.count() == 0 and stored.fact_sales.count() == 4


def test_monthly_alerts_hold_all_matching_rows_of_the_month(spark):
    ordinary = [("brand a", f"{1 + i % 28:02}-01-2026", f"c{i}", "ACTIVE", "india", "10", "100", "10", "1", "5") for i in range(200)]
    spikes = [("brand a", "05-01-2026", "spike", "ACTIVE", "india", "9000", "100", "10", "1", "5"), ("brand b", "05-02-2026", "spike", "ACTIVE", "india", "9000", "100", "10", "1", "5")]
    wh = build_warehouse(clean_ads(ad_rows(spark, ordinary + spikes)), clean_sales(shop_rows(spark, MICRO_SALES)))
    requests = spark.createDataFrame([(1, "Either", "All brands"), (2, "Unusual Spend", "Brand B"), (3, "Unusual CPC", "Brand A")], "request_id bigint, flag_type string, brand_filter string")
    found = anomaly_alerts_of_month(wh, requests, dt.date(2026, 1, 15))
    assert found.columns == ["request_id", *ALERT_COLUMNS]
    assert sorted((r.request_id, r.date_id.month, r.brand) for r in found.collect()) == [(1, 1, "Brand A"), (3, 1, "Brand A")]
    assert anomaly_alerts(wh, "Either").count() == 2
