"""Streaming spend alerts over files made up for the tests."""

import pytest
from pyspark.errors import StreamingQueryException

from adlytics.streaming.landed_streams import spend_alerts
from builders import ad_rows


def _land(spark, folder, spends):
    rows = [("brand a", "01-01-2026", name, "ACTIVE", "india", spend, "1000", "10", "1", "50") for name, spend in spends]
    ad_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_later_files_are_judged_by_all_rows_so_far(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    usual = [(f"campaign {i}", "100") for i in range(20)]
    _land(spark, landing, usual)
    assert spend_alerts(spark, landing, work).count() == 0
    # alone in its file, the high row would have a deviation of 0
    _land(spark, landing, [("campaign x", "10000"), usual[0]])
    raised = spend_alerts(spark, landing, work).collect()
    assert [(r.campaign_name, r.spend_inr, r.is_unusual_spend, r.is_unusual_cpc) for r in raised] == [("Campaign X", 10000.0, 1, 1)]


def test_unreadable_statistics_stop_the_stream(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, landing, [("campaign 1", "100")])
    spend_alerts(spark, landing, work)
    [batch] = (tmp_path / "work" / "warehouse" / "moments").iterdir()
    (batch / "part-broken.parquet").write_text("not a table")
    _land(spark, landing, [("campaign 2", "100")])
    with pytest.raises(StreamingQueryException):
        spend_alerts(spark, landing, work)
