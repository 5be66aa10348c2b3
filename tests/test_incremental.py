"""The cleaned tables that grow with landed files, run by run and as a stream."""

import pytest
from pyspark.sql import functions as F

from adlytics.operators.cleaning import clean_ad_stages, clean_shop_stages
from adlytics.sources.exports import ad_export, shop_export
from adlytics.streaming import landed_streams
from adlytics.streaming.landed_warehouse import LandedWarehouse


def _landings(df, runs=3):
    times = sorted(r[0] for r in df.select("loaded_at").distinct().collect())
    cuts = [times[len(times) * (i + 1) // runs - 1] for i in range(runs)]
    return [df.filter(F.col("loaded_at") <= c) for c in cuts]


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_runs_equal_one_batch_clean(spark, small_dir, tmp_path):
    raw, none = ad_export(spark, small_dir), shop_export(spark, small_dir).limit(0)
    stored = LandedWarehouse(spark, str(tmp_path / "ads"))
    for landed in _landings(raw):
        stored.run(landed, none)
    assert stored.run(raw, none) is None
    assert _rows(stored.clean_ads()) == _rows(clean_ad_stages(raw).clean)


def test_stop_before_commit_then_restart(spark, small_dir, tmp_path, monkeypatch):
    raw, none = shop_export(spark, small_dir), ad_export(spark, small_dir).limit(0)
    first, second, everything = _landings(raw)
    stored = LandedWarehouse(spark, str(tmp_path / "sales"))
    stored.run(none, first)
    committed = stored.clean_sales().count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(stored, "_commit", stop)
    with pytest.raises(RuntimeError):
        stored.run(none, second)
    monkeypatch.undo()
    # the half-written batch is invisible
    assert stored.clean_sales().count() == committed
    restarted = LandedWarehouse(spark, str(tmp_path / "sales"))
    restarted.run(none, second)
    restarted.run(none, everything)
    assert restarted.run(none, everything) is None
    assert _rows(restarted.clean_sales()) == _rows(clean_shop_stages(raw).clean)


def test_done_files_are_not_read_again(spark, small_dir, tmp_path):
    raw, none = ad_export(spark, small_dir), shop_export(spark, small_dir).limit(0)
    stored = LandedWarehouse(spark, str(tmp_path / "ads"))
    stored.run(raw, none)
    assert stored.ledger().count() == raw.select("export_file").distinct().count()
    assert stored.run(raw, none) is None
    assert stored.ledger().select("batch").distinct().count() == 1


def test_streamed_totals_survive_a_stop_between_ledger_and_checkpoint(spark, small_dir, tmp_path, monkeypatch):
    raw, landing, work = ad_export(spark, small_dir), str(tmp_path / "landing"), str(tmp_path / "work")
    raw.repartitionByRange(6, "loaded_at").write.parquet(landing)

    def stop(*_):
        raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        landed_streams.fold_landed(spark, landing, work, "ads", files_at_once=3, after=stop)
    found = landed_streams.ad_brand_days(spark, landing, work, files_at_once=3)
    clean = clean_ad_stages(raw).clean.groupBy("date", "brand").agg(F.round(F.sum("spend_inr"), 6), F.count("*"))
    assert _rows(found.select("date", "brand", "total_spend_inr", "row_count")) == _rows(clean)
    assert LandedWarehouse(spark, f"{work}/warehouse").ledger().count() == 2
