"""Column helpers: text, numbers, dates and ratios."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.functions.dates import day_of_week, monday_week, month_name, parse_day_first, shift_back_one_month
from adlytics.functions.numbers import decimal_identity, integer_text, parse_number
from adlytics.functions.ratios import ratio_or_null, ratio_or_zero, round_half_up
from adlytics.functions.text import clean_label, missing_to_null, strip_space, title_case, title_case_of_many
from adlytics.operators.cleaning import clean_order_id


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, fn, dtype="string"):
    return [r[0] for r in one_col(spark, values, dtype).select(fn("v")).collect()]


def test_title_case_capitalises_after_any_non_letter(spark):
    got = apply(spark, ["tof_broad-IN 2x o'neil", "éCOLE", "evergreen_advantage-IN 1x | always on", "", "ΔΕΛΤΑ δέλτα"], title_case)
    assert got == ["Tof_Broad-In 2X O'Neil", "École", "Evergreen_Advantage-In 1X | Always On", "", "Δελτα Δέλτα"]


def test_many_titles_equal_single_ones_and_simple_texts_are_done_in_batches(spark):
    values = ["tof_broad-IN 2x o'neil", " éCOLE ✨gO", "ΔΕΛΤΑ δέλτα", "ОСЕНЬ-зима", "", None, "straße ßa", "ΟΔΟΣ ας", "ǆ ǅa", "אa bc", "ⓐb Ⓐ", "ıİ i"]
    rows = one_col(spark, values)
    assert [r[0] for r in rows.select(title_case_of_many("v")).collect()] == apply(spark, [v and v.strip() for v in values], title_case)
    assert "ArrowEvalPython" in rows.select(title_case_of_many("v"))._jdf.queryExecution().executedPlan().toString()


def test_strip_removes_tabs_and_no_break_spaces(spark):
    assert apply(spark, ["\tIndia ", " a b ", " x　"], strip_space) == ["India", "a b", "x"]


@pytest.mark.parametrize("raw", ["#N/A", "NAN", " null ", "", "   ", None, "n/a", "None", "NA", "nan"])
def test_missing_and_nothing_labels_become_unknown(spark, raw):
    assert apply(spark, [raw], clean_label) == ["Unknown"]


def test_labels_keep_real_values(spark):
    assert apply(spark, [" BRAND A ", "brand a\t", "UNITED ARAB EMIRATES", "unknown"], clean_label) == [
        "Brand A", "Brand A", "United Arab Emirates", "Unknown",
    ]


def test_missing_tokens_are_exact_cells(spark):
    got = apply(spark, ["NaN", "NAN", "-nan", "<NA>", "#NA", "N/A ", "null"], missing_to_null)
    assert got == [None, "NAN", None, None, None, "N/A ", None]


def test_number_parsing(spark):
    values = [" 12 ", "1e3", "inf", "-Infinity", ".0", "5.", "-0", "NAN", "NaN", "1,000", "1d", "0x1p3", "oops", "₹100", "1.2.3", "", None]
    got = apply(spark, values, parse_number)
    assert got[:7] == [12.0, 1000.0, float("inf"), float("-inf"), 0.0, 5.0, -0.0]
    assert got[7:] == [None] * 10


def test_order_numbers_are_exact_integer_text(spark):
    values = ["5000012345.0", " 5000012345 ", "5001.9", "9007199254740993", "#1001", "0005001.500", "-12.5", "NaN", "abc"]
    assert apply(spark, values, integer_text) == ["5000012345", "5000012345", "5001", "9007199254740993", None, "5001", "-12", None, None]
    ident = apply(spark, values, decimal_identity)
    assert ident[0] == ident[1] == "5000012345"
    assert ident[5] == "5001.5"


def test_day_first_dates(spark):
    values = ["5-1-2026", "05-01-2026", "31-02-2026", "2026-01-05", "01/01/2026", "01-01-2026 ", "01-01-2026 00:00:00", "00-01-2026", "29-02-2024", "NAN"]
    got = apply(spark, values, parse_day_first)
    assert got == [dt.date(2026, 1, 5), dt.date(2026, 1, 5), None, None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_calendar_parts(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 4), dt.date(2026, 1, 5), dt.date(2025, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(day_of_week(F.col("d")), monday_week(F.col("d")), month_name(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(4, 0, "January"), (0, 0, "January"), (1, 1, "January"), (3, 52, "December")]


def test_calendar_week_matches_python_strftime(spark):
    start = dt.date(2000, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 11000, 7)] + [start + dt.timedelta(days=i) for i in range(3, 11000, 11)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(monday_week(F.col("d"))).collect()]
    assert got == [int(d.strftime("%W")) for d in days]


def test_month_shift_keeps_month_ends(spark):
    days = [dt.date(2026, 3, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 15), dt.date(2024, 3, 29)]
    got = apply(spark, days, lambda c: shift_back_one_month(F.col(c)), "date")
    assert got == [dt.date(2026, 2, 28), dt.date(2026, 1, 31), dt.date(2026, 2, 15), dt.date(2024, 2, 29)]


def test_ratios_and_rounding(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 3.0), (1.005, 1.0), (-2.5, 1.0)], "a double, b double")
    rows = df.select(
        ratio_or_null(F.col("a"), F.col("b")), ratio_or_zero(F.col("a"), F.col("b")), round_half_up(F.col("a") / F.lit(1.0), 2)
    ).collect()
    assert rows[0][0] is None and rows[0][1] == 0.0
    assert rows[1][0] == pytest.approx(1 / 3)
    assert rows[2][2] == 1.01
    assert rows[3][2] == -2.5


def test_order_number_is_parsed_once(spark):
    parses = lambda column: str(column).lower().count("translate")
    assert parses(clean_order_id("v")) == parses(integer_text("v")) > 0
    values = ["5001", "5001.0", " 5001 ", "5001\n", "0", "-0", "007", "5.", "abc", "  ", None]
    assert apply(spark, values, clean_order_id) == ["5001", "5001", "5001", "5001", "0", "0", "7", "5", "abc", "Unknown", "Unknown"]


def test_title_case_changes_letters_only(spark):
    assert apply(spark, ["a\0b c", "online STORE"], title_case) == ["A\0B C", "Online Store"]
