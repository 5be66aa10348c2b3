"""Campaign comparisons that plain SQL does not state: the forecast, and odd cases."""

import datetime as dt
import os

import pytest

from adlytics.operators import quality
from adlytics.operators.cleaning import clean_ad_stages, clean_shop_stages
from adlytics.operators.warehouse import build_warehouse
from adlytics.plans.insight_jobs import forecast_campaign_roas
from builders import MICRO_ADS, MICRO_SALES, ad_rows, shop_rows

MARCH = dt.date(2026, 3, 1)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_past(spark, data_dir, dataset):
    found = forecast_campaign_roas(spark, os.path.join(data_dir, dataset)).collect()
    assert found and all(r.predicted_roas >= 0 for r in found)
    known = [r for r in found if r.past_roas is not None]
    error = {x: sum(abs(r[x] - r.actual_roas) * r.actual_spend_inr for r in known) for x in ("predicted_roas", "past_roas")}
    assert error["predicted_roas"] <= 1.1 * error["past_roas"]


def made_up(spark, rows):
    """Days of campaigns, made up for the tests: name, date, spend, clicks, value."""
    ads = [("brand a", date, name, "ACTIVE", "india", str(spend), "10", str(clicks), "1", str(value)) for name, date, spend, clicks, value in rows]
    return build_warehouse(clean_ad_stages(ad_rows(spark, ads)).clean, clean_shop_stages(shop_rows(spark, [])).clean)


def test_unknown_cells_are_counted_per_column(spark):
    ads, sales = clean_ad_stages(ad_rows(spark, MICRO_ADS)).clean, clean_shop_stages(shop_rows(spark, MICRO_SALES)).clean
    found = {(r.dataset, r.column_name): (r.unknown_cells, r.clean_rows) for r in quality.unknown_profile(ads, sales).collect()}
    assert found == {
        ("ads", "brand"): (0, 7), ("ads", "campaign_name"): (1, 7), ("ads", "status"): (1, 7), ("ads", "region"): (1, 7),
        ("sales", "brand"): (0, 4), ("sales", "sales_channel"): (1, 4), ("sales", "region"): (0, 4),
    }
