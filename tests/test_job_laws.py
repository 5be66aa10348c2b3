"""Laws the jobs must satisfy on real input tables."""

import pytest


def test_load_warehouse_stores_and_counts(spark, small_dir, tmp_path):
    from adlytics.plans.warehouse_jobs import load_warehouse
    from adlytics.sources.warehouse_store import read_warehouse

    root = str(tmp_path / "wh")
    counts = {r.object_name: r for r in load_warehouse(spark, small_dir, root).collect()}
    assert len(counts) == 11 and all(r.passed for r in counts.values())
    stored = read_warehouse(spark, root)
    assert stored.fact_campaign_performance.count() == counts["fact_campaign_performance"].row_count
    assert (tmp_path / "wh").exists()
    months = [p.name for p in next((tmp_path / "wh" / "versions").iterdir()).joinpath("fact_sales").iterdir() if p.name.startswith("report_month=")]
    assert len(months) >= 6
    second = {r.object_name: r.row_count for r in load_warehouse(spark, small_dir, root).collect()}
    assert second == {k: v.row_count for k, v in counts.items()}


def test_missing_input_fails_early(spark, tmp_path):
    from adlytics.plans.warehouse_jobs import load_warehouse

    with pytest.raises(FileNotFoundError):
        load_warehouse(spark, str(tmp_path), str(tmp_path / "wh"))
