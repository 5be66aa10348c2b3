"""Small export tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from adlytics.sources.exports import AD_EXPORT_COLUMNS, AD_EXPORT_SCHEMA, SHOP_EXPORT_COLUMNS, SHOP_EXPORT_SCHEMA

LOADED = dt.datetime(2026, 1, 2, 2, 0)


def ad_rows(spark, rows, export_file="ads_1.csv", loaded_at=LOADED):
    """Ad export rows from tuples of the first ten export columns (reach is
    filled with a constant)."""
    full = [tuple(r) + ("100", export_file, loaded_at) if len(r) == 10 else tuple(r) + (export_file, loaded_at) for r in rows]
    return spark.createDataFrame(full, AD_EXPORT_SCHEMA)


def shop_rows(spark, rows, export_file="shop_1.csv", loaded_at=LOADED):
    full = [tuple(r) + (export_file, loaded_at) for r in rows]
    return spark.createDataFrame(full, SHOP_EXPORT_SCHEMA)


# The worked example, made up for the tests: ten ad rows and six sales rows
# with every kind of fault (repeats, a value-equal repeat, padding, case,
# junk, negatives, missing cells, an impossible and a missing date).
MICRO_ADS = [
    ("brand a", "01-01-2026", "tof_broad", "ACTIVE", "india", "100", "1000", "50", "5", "400"),
    ("brand a", "01-01-2026", "tof_broad", "ACTIVE", "india", "100.0", "1000", "50", "5", "400"),
    (" BRAND A ", "01-01-2026", "retarget", "PAUSED", "india", "-200", "2000", "40", "2", "300"),
    ("brand a", "05-01-2026", "tof_broad", "ACTIVE", "united kingdom", "100", "0", "0", "0", "50"),
    ("brand a", "02-02-2026", "tof_broad", "ACTIVE", "india", "300", "3000", "60", "6", "900"),
    ("brand a", "02-02-2026", "retarget", "PAUSED", "india", "100", "1000", "oops", "1", "100"),
    ("brand b", "02-02-2026", "NAN", "none", "", None, "500", "10", "0", "0"),
    ("brand b", "28-03-2026", "sale 2x", "ACTIVE", "canada", "2000", "10000", "20", "10", "4000"),
    ("brand b", "NAN", "sale 2x", "ACTIVE", "canada", "50", "100", "1", "0", "0"),
    ("brand b", "31-02-2026", "sale 2x", "ACTIVE", "canada", "50", "100", "1", "0", "0"),
]

MICRO_SALES = [
    ("brand a", "01-01-2026", "5001.0", "online store", "india", "1000", "-100", "1"),
    ("brand a", "01-01-2026", "5001.0", "online store", "india", "1000", "-100", "1"),
    ("brand a", "01-01-2026", None, "instagram", "india", "500", None, "1"),
    ("brand a", "03-01-2026", "5003", "online store", "india", "700", "0", "1"),
    ("brand b", "28-03-2026", "5004", "n/a", "canada", "-800", "0", "0"),
    ("brand b", "NAN", "5005", "online store", "canada", "90", "0", "1"),
]

assert len(AD_EXPORT_COLUMNS) == 11 and len(SHOP_EXPORT_COLUMNS) == 8
