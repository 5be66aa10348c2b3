"""The warehouse that grows with landed files: against one load of everything."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.operators import views
from adlytics.operators.cleaning import clean_ad_stages, clean_shop_stages
from adlytics.operators.warehouse import build_warehouse
from adlytics.sources.exports import ad_export, shop_export
from adlytics.streaming.landed_warehouse import LandedWarehouse
from builders import ad_rows, shop_rows


def rows(df, *columns):
    picked = df.select(*columns) if columns else df
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in picked.collect()), key=str)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exports(request, spark, data_dir):
    source = f"{data_dir}/{request.param}"
    return ad_export(spark, source), shop_export(spark, source)


def run_until(stored, exports, *days):
    for day in days:
        stored.run(*[x.where(F.col("loaded_at") <= dt.datetime(2026, *day)) for x in exports])


@pytest.fixture(scope="module")
def grown(exports, spark, tmp_path_factory):
    stored = LandedWarehouse(spark, str(tmp_path_factory.mktemp("grown")))
    run_until(stored, exports, (1, 5), (2, 20), (12, 31))
    return stored


@pytest.fixture(scope="module")
def whole(exports):
    return build_warehouse(clean_ad_stages(exports[0]).clean, clean_shop_stages(exports[1]).clean)


def test_tables_equal_one_load(grown, whole):
    wh = grown.warehouse()
    assert rows(wh.dim_date) == rows(whole.dim_date)
    assert rows(wh.ads().drop("report_month")) == rows(whole.ads())
    assert rows(wh.sales().drop("report_month")) == rows(whole.sales())
    for fact, row_id, dim, key in ((wh.fact_campaign_performance, "perf_id", wh.dim_campaign, "campaign_id"), (wh.fact_sales, "sale_id", wh.dim_channel, "channel_id")):
        assert fact.select(row_id).distinct().count() == fact.count() == fact.join(dim, key).count()
        assert sorted(r[0] for r in dim.select(key).collect()) == list(range(1, dim.count() + 1))


def test_ids_do_not_depend_on_the_runs(grown, exports, spark, tmp_path):
    once = LandedWarehouse(spark, str(tmp_path))
    once.run(*exports)
    assert rows(once.members()) == rows(grown.members())
    assert rows(once.daily_totals()) == rows(grown.daily_totals())
    by_arrival = [r.member_id for r in once.members().where("dimension = 'campaign'").orderBy("first_loaded_at", "brand", "campaign_name", "region", "status").collect()]
    assert by_arrival == list(range(1, len(by_arrival) + 1))


def test_monthly_reports_from_daily_totals(grown, whole):
    assert rows(views.region_performance_of_days(grown.daily_totals())) == rows(views.region_performance(whole))


def test_active_campaigns_of_a_period(grown, whole):
    first, last = dt.date(2025, 12, 10), dt.date(2026, 2, 3)
    exact = whole.ads().where(F.col("date_id").between(first, last)).groupBy("brand").agg(F.count_distinct("campaign_name"))
    exact, found = (dict(map(tuple, x.collect())) for x in (exact, grown.active_campaigns(first, last)))
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= 1 + 0.05 * exact[k] for k in exact)


def test_stop_before_the_ledger_and_restart(exports, spark, tmp_path, monkeypatch):
    stored = LandedWarehouse(spark, str(tmp_path))
    run_until(stored, exports, (1, 5))
    before = rows(stored.members())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(stored, "_commit", stop)
    with pytest.raises(RuntimeError):
        stored.run(*exports)
    assert rows(stored.members()) == before
    restarted = LandedWarehouse(spark, str(tmp_path))
    restarted.run(*exports)
    assert restarted.run(*exports) is None
    once = LandedWarehouse(spark, str(tmp_path / "once"))
    once.run(*exports)
    assert rows(restarted.members()) == rows(once.members())


def test_a_late_file_rewrites_only_its_days(spark, tmp_path):
    # export lines made up for the test
    first = [("brand a", f"0{d}-01-2026", "tof", "ACTIVE", "india", "100", "1000", "50", "5", "400") for d in (1, 2)]
    late = [first[0], ("brand a", "02-01-2026", "new", "ACTIVE", "india", "7", "1", "1", "1", "1")]
    sales = shop_rows(spark, [("brand a", "01-01-2026", "5001", "online store", "india", "1000", "0", "1")])
    stored, day = LandedWarehouse(spark, str(tmp_path)), dt.datetime(2026, 1, 9)
    stored.run(ad_rows(spark, first), sales)
    stored.run(ad_rows(spark, first).union(ad_rows(spark, late, "ads_2.csv", day)), sales)
    per_batch = stored.stored("daily_totals").groupBy("batch").agg(F.collect_set("date").alias("days")).orderBy("batch").collect()
    assert [sorted(x.day for x in r.days) for r in per_batch] == [[1, 2], [2]]
    totals = {r.date.day: r for r in stored.daily_totals().collect()}
    assert (totals[1].ad_rows, totals[1].sales_rows, totals[2].ad_rows, totals[2].spend_inr) == (1, 1, 2, 107.0)
    assert totals[2].last_changed_at == day and totals[1].last_changed_at < day


def test_no_files_and_no_rows(spark, tmp_path):
    stored = LandedWarehouse(spark, str(tmp_path))
    assert stored.run(ad_rows(spark, []), shop_rows(spark, [])) is None
    assert stored.members().count() == stored.daily_totals().count() == stored.warehouse().ads().count() == 0


def test_ratios_are_computed_on_reading(spark, tmp_path):
    # made up for the test: endless amounts, whose ratios are judged before they become 0
    ads = ad_rows(spark, [("brand a", "03-01-2026", f"c{i}", "ACTIVE", "india", *x) for i, x in enumerate((("5", "1", "1", "1", "inf"), ("inf", "1", "1", "1", "9")))])
    stored = LandedWarehouse(spark, str(tmp_path))
    stored.run(ads, shop_rows(spark, []))
    assert "roas" not in stored.stored("ad_facts").columns
    assert rows(stored.clean_ads()) == rows(clean_ad_stages(ads).clean)
    assert [r.amount_inr for r in stored.members().orderBy("campaign_name").collect()] == [5.0, 0.0]
