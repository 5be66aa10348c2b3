"""Jobs share one stored load of the exports for as long as these stay the same."""

import shutil

from adlytics.plans import insight_jobs
from builders import  ad_rows, shop_rows


def test_sql_parameters_may_hold_quotes(spark, tmp_path):
    rows = [("o'neil", "01-01-2026", "tof", "ACTIVE", "india", "5", "1", "1", "1", "1")]  # made up for the test
    ad_rows(spark, rows).write.parquet(str(tmp_path / "ad_export.parquet"))
    shop_rows(spark, []).write.parquet(str(tmp_path / "shop_export.parquet"))
    sql = "SELECT spend_inr FROM flexible_performance WHERE brand = :brand AND spend_inr > :least"
    found = [insight_jobs.ad_hoc_sql(spark, str(tmp_path), sql, parameters={"brand": brand, "least": 1}).count() for brand in ("O'Neil", "' OR 1 = 1 --")]
    assert found == [1, 0]
