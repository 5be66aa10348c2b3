"""Cleaning of the raw ad and web-shop exports.

Stage order matters and is fixed:

1. deduplicate over every export column (landing columns ignored), where a
   missing cell equals any other missing cell and a numeric cell that parses
   compares by value (``100`` equals ``100.0``);
2. parse the day-first report date and drop rows without a real date;
3. repair numbers (0 for missing or junk, absolute value) and text (strip,
   title case, ``Unknown``); flag ad rows whose metric inputs were repaired;
4. ads only: row ratios, zeroing of infinities, and table-wide z-score
   outlier flags on spend and cost per click.

Deduplication runs on a compact projection (one comparison value per export
column) rather than on the raw rows, and every cleaned column is derived from
that projection, so the only full shuffle of the raw data is the dedup itself
and it carries no column twice. Map-side partial aggregation collapses copies
of a row before the shuffle, so a row repeated many times does not overload
one reducer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.dates import parse_day_first
from adlytics.functions.numbers import decimal_identity_sql, finite_or_zero, integer_text_sql, number_sql
from adlytics.functions.sqltext import col, ident
from adlytics.functions.ratios import positive_ratio_or_zero
from adlytics.functions.text import UNKNOWN, clean_labels, missing_sql, missing_to_null, strip_sql
from adlytics.sources.storage import Scratch

# Ad export metric columns and their cleaned names, in output order.
AD_METRICS = (
    ("amount_spent_inr", "spend_inr"),
    ("impressions", "impressions"),
    ("clicks_all", "clicks"),
    ("purchases", "purchases"),
    ("purchases_conversion_value_inr", "conversion_value_inr"),
)

# Ad export text columns and their cleaned names, in output order.
AD_LABELS = (
    ("data_source_name", "brand"),
    ("campaign_name", "campaign_name"),
    ("campaign_effective_status", "status"),
    ("country_funnel", "region"),
)

# Shop export metric columns and their cleaned names.
SHOP_METRICS = (
    ("total_sales_inr", "total_sales_inr"),
    ("returns_inr", "returns_inr"),
    ("orders", "total_orders"),
)

# Shop export text columns and their cleaned names.
SHOP_LABELS = (
    ("data_source_name", "brand"),
    ("sales_channel", "sales_channel"),
    ("country_funnel", "region"),
)

# Columns of the cleaned ad table, in order.
CLEAN_AD_COLUMNS = (
    "brand",
    "date",
    "campaign_name",
    "status",
    "region",
    "spend_inr",
    "impressions",
    "clicks",
    "purchases",
    "conversion_value_inr",
    "ctr_pct",
    "cpc_inr",
    "cpm_inr",
    "roas",
    "roi_pct",
    "metric_recalc_flag",
    "is_unusual_spend",
    "is_unusual_cpc",
)

# Columns of the cleaned sales table, in order.
CLEAN_SHOP_COLUMNS = (
    "brand",
    "date",
    "order_id",
    "sales_channel",
    "region",
    "total_sales_inr",
    "returns_inr",
    "total_orders",
)

# Absolute z-score above which a row is unusual.
OUTLIER_Z = 2.0

# Ad columns that are judged for outliers, and their flags.
OUTLIER_FLAGS = {"spend_inr": "is_unusual_spend", "cpc_inr": "is_unusual_cpc"}


def _value(name: str) -> str:
    return f"{name}__value"


def _junk(name: str) -> str:
    return f"{name}__junk"


def metric_key_columns(raw_name: str) -> list[Column]:
    """Two comparison columns for one numeric export cell: its parsed value,
    and its raw text when it is present but does not parse. Both are null for
    a missing cell, so missing equals missing. The junk test reads the
    parsed value first, so the parse is shared with the value column."""
    e = ident(raw_name)
    value = number_sql(e)
    junk = f"CASE WHEN ({value}) IS NULL AND NOT {missing_sql(e)} THEN {e} END"
    return [col(value).alias(_value(raw_name)), col(junk).alias(_junk(raw_name))]


def text_key_column(raw_name: str) -> Column:
    """Comparison column for a text cell: the raw text, null when missing."""
    return missing_to_null(raw_name).alias(raw_name)


@dataclass(frozen=True)
class CleaningStages:
    """The DataFrames of one cleaning run, one per stage.

    ``raw`` holds the export as read; ``deduplicated`` one row per distinct
    export row (comparison columns); ``dated`` those with a real report date
    (adds ``date``); ``clean`` the cleaned table. All are lazy.
    """

    raw: DataFrame
    deduplicated: DataFrame
    dated: DataFrame
    clean: DataFrame


# ---------------------------------------------------------------------------
# ads


def ad_dedup_projection(raw: DataFrame, include_reach: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Comparison columns of the ad export (one or two per export column), and
    the raw columns named in ``carry``."""
    cols: list[Column] = [
        text_key_column(c)
        for c in ("data_source_name", "report_date", "campaign_name", "campaign_effective_status", "country_funnel")
    ]
    for raw_name in [r for r, _ in AD_METRICS] + (["reach"] if include_reach else []):
        cols.extend(metric_key_columns(raw_name))
    return raw.select(*cols, *carry)


def row_hashes(compared: list[str], name: str = "key") -> list[Column]:
    """Two 64-bit hashes, ``key_1`` and ``key_2`` (or another ``name``), that together
    stand for the columns ``compared`` of a row."""
    # hashes skip nulls, so which columns are null is hashed too
    nulls = [F.col(x).isNull() for x in compared]
    return [F.xxhash64(F.lit(i), *nulls, *compared).alias(f"{name}_{i}") for i in (1, 2)]


def drop_exact_duplicates(keys: DataFrame) -> DataFrame:
    """One row per distinct comparison row."""
    return keys.distinct()


def ad_metric_columns() -> list[Column]:
    """Repaired metrics (infinities still present) and the corrected-input flag, from
    the parsed values of ad comparison rows."""
    out = []
    dirty = F.lit(False)
    for raw, name in AD_METRICS:
        v = F.col(_value(raw))
        out.append(F.abs(F.coalesce(v, F.lit(0.0))).alias(name))
        dirty = dirty | v.isNull() | (v < 0)
    return [*out, dirty.cast("int").alias("metric_recalc_flag")]


def label_ads(dated: DataFrame) -> DataFrame:
    """Cleaned labels and parsed values of dated ad comparison rows."""
    return clean_labels(dated, AD_LABELS, ["date", *[_value(raw) for raw, _ in AD_METRICS]])


def ad_metric_repairs(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned labels, repaired metrics (infinities still present) and the
    corrected-input flag of dated ad comparison rows, and the columns in ``carry``."""
    metrics = df.select(F.col("date"), *[F.col(raw) for raw, _ in AD_LABELS], *ad_metric_columns(), *carry)
    keep = ["date"] + [name for _, name in AD_METRICS] + ["metric_recalc_flag", *carry]
    labelled = clean_labels(metrics, AD_LABELS, keep)
    return labelled.select("date", *[name for _, name in AD_LABELS], *keep[1:])


def add_row_metrics(df: DataFrame) -> DataFrame:
    """Row ratios (0 on a zero denominator), then every infinite or NaN ratio
    or metric becomes 0."""
    spend, impr, clicks, value = (F.col(c) for c in ("spend_inr", "impressions", "clicks", "conversion_value_inr"))
    ratios = {
        "ctr_pct": positive_ratio_or_zero(clicks, impr) * 100,
        "cpc_inr": positive_ratio_or_zero(spend, clicks),
        "cpm_inr": positive_ratio_or_zero(spend, impr) * 1000,
        "roas": positive_ratio_or_zero(value, spend),
        "roi_pct": positive_ratio_or_zero(value - spend, spend) * 100,
    }
    with_ratios = df.withColumns(ratios)
    fixed = {c: finite_or_zero(F.col(c)) for c in list(ratios) + [n for _, n in AD_METRICS]}
    return with_ratios.withColumns(fixed)


def outlier_moments(df: DataFrame, columns=tuple(OUTLIER_FLAGS)) -> DataFrame:
    """One row ``s`` with the mean and population deviation of ``columns``."""
    aggs = []
    for src in columns:
        aggs += [F.avg(src).alias(f"{src}_mean"), F.stddev_pop(src).alias(f"{src}_sd")]
    return df.agg(F.struct(*aggs).alias("s"))


def zscore_flags(df: DataFrame, columns: dict[str, str], threshold: float = OUTLIER_Z, moments: DataFrame | None = None) -> DataFrame:
    """Add a 0/1 flag per column: 1 when the population z-score over all rows
    of ``df`` is above ``threshold`` in absolute value (z = 0 when the
    deviation is 0).

    The mean and deviation come from ``moments``, or from one global aggregate,
    evaluated as a scalar subquery: partial aggregates per task, one tiny final
    merge, no shuffle of rows and no single-partition window.
    """
    stats = (moments or outlier_moments(df, tuple(columns))).select("s").scalar()
    flags = {}
    for src, flag in columns.items():
        mean, sd = stats.getField(f"{src}_mean"), stats.getField(f"{src}_sd")
        z = F.when(sd > 0, (F.col(src) - mean) / sd).otherwise(F.lit(0.0))
        flags[flag] = (F.abs(z) > threshold).cast("int")
    return df.withColumns(flags)


def _dedup_stage(keys: DataFrame, scratch: Scratch | None) -> tuple[DataFrame, DataFrame]:
    """Deduplicated rows and their dated subset. With ``scratch`` the deduplicated
    rows (with the parsed date) are stored there once, so jobs that read the stages
    several times do not repeat the scan and the dedup shuffle."""
    dedup = drop_exact_duplicates(keys).withColumn("date", parse_day_first("report_date"))
    if scratch:
        dedup = scratch.keep(dedup)
    return dedup, dedup.filter(F.col("date").isNotNull())


def ads_from_dated(dated: DataFrame) -> DataFrame:
    """Cleaned ad table from dated comparison rows: labels, repaired metrics,
    row ratios, and outlier flags over all of ``dated``."""
    return with_outlier_flags(ads_unflagged_from_dated(dated))


def with_outlier_flags(unflagged: DataFrame) -> DataFrame:
    """The cleaned ad table from its rows without outlier flags."""
    return zscore_flags(unflagged, OUTLIER_FLAGS).select(*CLEAN_AD_COLUMNS)


def clean_ad_stages(raw: DataFrame, scratch: Scratch | None = None) -> CleaningStages:
    """All cleaning stages of an ad export."""
    dedup, dated = _dedup_stage(ad_dedup_projection(raw), scratch)
    return CleaningStages(raw, dedup, dated, ads_from_dated(dated))


def with_undated(raw: DataFrame, keys: DataFrame, dated: DataFrame, clean: DataFrame) -> CleaningStages:
    """The cleaning stages of an export whose ``dated`` and ``clean`` rows are stored.
    ``keys`` are its comparison columns; only those without a real date are
    deduplicated here, to complete the deduplicated rows."""
    undated = drop_exact_duplicates(keys.where(parse_day_first("report_date").isNull()))
    return CleaningStages(raw, dated.select("date").union(undated.select(F.lit(None).cast("date"))), dated, clean)


def ads_unflagged_from_dated(dated: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned ad rows without the outlier flags (which need every row), with the
    columns in ``carry``."""
    return add_row_metrics(ad_metric_repairs(dated, carry))


def clean_ads(raw: DataFrame) -> DataFrame:
    """The cleaned ad table (18 columns) of a raw ad export."""
    return clean_ad_stages(raw).clean


# ---------------------------------------------------------------------------
# sales


def order_key_column(raw_name: str = "order_id") -> Column:
    """Comparison column for an order number: the canonical text of its exact
    value when it is a decimal number (``5001.0`` and `` 5001`` both give
    ``5001``), else its raw text, null when missing. A text that is not a
    decimal number can never equal a canonical value."""
    e = ident(raw_name)
    return col(f"coalesce({decimal_identity_sql(e)}, CASE WHEN {missing_sql(e)} THEN NULL ELSE {e} END)").alias(raw_name)


def clean_order_id(key_name: str) -> Column:
    """Cleaned order number from its comparison column: integer digits for a
    decimal number, ``Unknown`` when missing, else the stripped text."""
    e = ident(key_name)
    stripped = strip_sql(e)
    return col(f"CASE WHEN {e} IS NULL THEN 'Unknown' ELSE coalesce({integer_text_sql(e)}, nullif({stripped}, ''), 'Unknown') END")


def shop_dedup_projection(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Comparison columns of the shop export, and the raw columns named in
    ``carry``."""
    cols: list[Column] = [
        text_key_column("data_source_name"),
        text_key_column("report_date"),
        order_key_column("order_id"),
        text_key_column("sales_channel"),
        text_key_column("country_funnel"),
    ]
    for raw_name, _ in SHOP_METRICS:
        cols.extend(metric_key_columns(raw_name))
    return raw.select(*cols, *carry)


def shop_metric_columns() -> list[Column]:
    """Repaired amounts, from the parsed values of shop comparison rows."""
    return [F.abs(finite_or_zero(F.col(_value(raw)))).alias(name) for raw, name in SHOP_METRICS]


def label_sales(dated: DataFrame) -> DataFrame:
    """Cleaned labels and order numbers, and parsed values, of dated shop comparison rows."""
    keep = ["date", "order_id", *[_value(raw) for raw, _ in SHOP_METRICS]]
    return clean_labels(dated.withColumn("order_id", clean_order_id("order_id")), SHOP_LABELS, keep)


def shop_repairs(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned sales rows from dated shop comparison rows, with the columns in
    ``carry``."""
    base = df.select(
        F.col("date"),
        clean_order_id("order_id").alias("order_id"),
        *[F.col(raw) for raw, _ in SHOP_LABELS],
        *shop_metric_columns(),
        *carry,
    )
    keep = ["date", "order_id"] + [name for _, name in SHOP_METRICS] + list(carry)
    return clean_labels(base, SHOP_LABELS, keep)


def clean_shop_stages(raw: DataFrame, scratch: Scratch | None = None) -> CleaningStages:
    """All cleaning stages of a shop export."""
    dedup, dated = _dedup_stage(shop_dedup_projection(raw), scratch)
    return CleaningStages(raw, dedup, dated, sales_from_dated(dated))


def sales_from_dated(dated: DataFrame) -> DataFrame:
    """Cleaned sales table from dated comparison rows."""
    return shop_repairs(dated).select(*CLEAN_SHOP_COLUMNS)


def clean_sales(raw: DataFrame) -> DataFrame:
    """The cleaned sales table (8 columns) of a raw shop export."""
    return clean_shop_stages(raw).clean


# ---------------------------------------------------------------------------
# arrival times


def first_arrivals(keys: DataFrame, amount: str) -> DataFrame:
    """Brand, ``date``, repaired ``amount`` and ``loaded_at`` of every cleaned
    row, at the load time of its earliest copy. ``keys`` are comparison columns
    with ``loaded_at``, ``amount`` names an export metric. Rows are compared by
    their hashes, so that tasks hold only these and what is returned."""
    hashes = row_hashes([c for c in keys.columns if c != "loaded_at"])
    dated = keys.withColumn("date", parse_day_first("report_date")).filter(F.col("date").isNotNull())
    needed = dated.select("data_source_name", "date", F.abs(finite_or_zero(F.col(_value(amount)))).alias("amount"), "loaded_at", *hashes)
    repaired = needed.groupBy("key_1", "key_2", "data_source_name", "date", "amount").agg(F.min("loaded_at").alias("loaded_at"))
    return clean_labels(repaired, (("data_source_name", "brand"),), ["date", "amount", "loaded_at"])


# ---------------------------------------------------------------------------
# stage profiles shared with the audit


def numeric_cell_counts(dated: DataFrame, metrics) -> list[Column]:
    """Per metric: missing, negative and filled-with-zero cell counts of
    dated comparison rows, as aggregate expressions."""
    out = []
    for raw, name in metrics:
        v, j = F.col(_value(raw)), F.col(_junk(raw))
        out += [
            F.count_if(v.isNull() & j.isNull()).alias(f"{name}__missing"),
            F.count_if(v < 0).alias(f"{name}__negative"),
            F.count_if(v.isNull()).alias(f"{name}__filled"),
        ]
    return out
