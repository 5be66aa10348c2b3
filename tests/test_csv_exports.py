"""Exports delivered as CSV with spreadsheet headers."""

import csv
import datetime as dt

import pytest

from adlytics.operators.cleaning import clean_ad_stages, clean_shop_stages
from adlytics.sources.exports import read_ad_export, read_shop_export
from builders import MICRO_ADS, MICRO_SALES

AD_HEADER = ["Data Source name", "Date", "Campaign Name", "Campaign Effective Status", "Country Funnel",
             "Amount Spent (INR)", "Impressions", "Clicks (all)", "Purchases", "Purchases Conversion Value (INR)"]
SHOP_HEADER = ["Data Source name", "Date", "Order ID", "Sales Channel", "Country Funnel", "Total Sales (INR)", "Returns (INR)", "Orders"]


def _write(path, header, rows):
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_csv_ads_clean_like_the_table(spark, tmp_path):
    folder = tmp_path / "ads"
    folder.mkdir()
    _write(folder / "Campaign_Raw.csv", AD_HEADER, MICRO_ADS)
    raw = read_ad_export(spark, str(folder), fmt="csv")
    assert raw.columns[-2:] == ["export_file", "loaded_at"]
    assert raw.select("export_file").distinct().first()[0] == "Campaign_Raw.csv"
    stages = clean_ad_stages(raw)
    assert (stages.raw.count(), stages.deduplicated.count(), stages.clean.count()) == (10, 9, 7)


def test_csv_sales(spark, tmp_path):
    folder = tmp_path / "sales"
    folder.mkdir()
    _write(folder / "Raw_Shopify_Sales.csv", SHOP_HEADER, MICRO_SALES)
    stages = clean_shop_stages(read_shop_export(spark, str(folder), fmt="csv"))
    assert sorted(r.order_id for r in stages.clean.collect()) == ["5001", "5003", "5004", "Unknown"]


def test_missing_column_and_broken_row(spark, tmp_path):
    _write(tmp_path / "a.csv", AD_HEADER[1:], [r[1:] for r in MICRO_ADS])
    with pytest.raises(ValueError, match="data_source_name"):
        read_ad_export(spark, str(tmp_path), fmt="csv")
    folder = tmp_path / "line"
    folder.mkdir()
    row = ("brand\na", *MICRO_ADS[0][1:])  # a line break inside a cell, made up for the test
    _write(folder / "b.csv", AD_HEADER, [row])
    with pytest.raises(Exception, match="(?i)malformed"):
        read_ad_export(spark, str(folder), fmt="csv").collect()
    assert read_ad_export(spark, str(folder), fmt="csv", multi_line=True).first().data_source_name == "brand\na"
