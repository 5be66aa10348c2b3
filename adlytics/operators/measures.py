"""Dashboard measures.

Measures are named aggregates of one fact. Ratios are fractions (not
percentages) and give 0 on a zero denominator; only the month-over-month
change gives null. Each fact is aggregated on its own and the results meet
on shared keys, so the two facts never multiply each other's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.dates import month_start, shift_back_one_month
from adlytics.functions.ratios import ratio_or_null, ratio_or_zero
from adlytics.operators.views import ad_rows, sales_rows
from adlytics.operators.warehouse import Warehouse, in_period

# Base measures summed over ad rows: measure name -> fact column.
AD_SUMS = {
    "total_spend": "spend_inr",
    "total_conversion_value": "conversion_value_inr",
    "total_conversions": "purchases",
    "total_impressions": "impressions",
    "total_clicks": "clicks",
}

# Base measures summed over sales rows: measure name -> fact column.
SALES_SUMS = {
    "total_shopify_revenue": "total_sales_inr",
    "net_shopify_revenue": "net_revenue_inr",
    "total_orders": "total_orders",
}

# The fourteen base measures in report order.
BASE_MEASURES = (
    "total_spend",
    "total_shopify_revenue",
    "total_conversion_value",
    "net_shopify_revenue",
    "total_conversions",
    "total_impressions",
    "total_clicks",
    "total_orders",
    "ctr",
    "cpc",
    "cpm",
    "roas",
    "roi",
    "conversion_rate",
)


def derived_measures() -> dict[str, Column]:
    """Fractions computed from the summed measures, 0 on a zero denominator."""
    spend, value, conv = F.col("total_spend"), F.col("total_conversion_value"), F.col("total_conversions")
    impr, clicks = F.col("total_impressions"), F.col("total_clicks")
    return {
        "ctr": ratio_or_zero(clicks, impr),
        "cpc": ratio_or_zero(spend, clicks),
        "cpm": ratio_or_zero(spend * 1000, impr),
        "roas": ratio_or_zero(value, spend),
        "roi": ratio_or_zero(value - spend, spend),
        "conversion_rate": ratio_or_zero(conv, clicks),
    }


def ad_sum_columns(names=None) -> list[Column]:
    names = names or AD_SUMS
    return [F.sum(AD_SUMS[n]).alias(n) for n in names]


def sales_sum_columns(names=None) -> list[Column]:
    names = names or SALES_SUMS
    return [F.sum(SALES_SUMS[n]).alias(n) for n in names]


def fill_zero(df: DataFrame, names) -> DataFrame:
    return df.withColumns({n: F.coalesce(F.col(n), F.lit(0.0)) for n in names})


def base_measures_by(wh: Warehouse, keys: list[str], frame: DataFrame | None = None) -> DataFrame:
    """The fourteen base measures per value of calendar ``keys``; ``frame``
    lists the key values to report (default: those with ad or sales rows).
    Missing sums are 0."""
    ads = ad_rows(wh).groupBy(*keys).agg(*ad_sum_columns())
    sales = sales_rows(wh).groupBy(*keys).agg(*sales_sum_columns())
    if frame is None:
        out = ads.join(sales, keys, "full_outer")
    else:
        out = frame.join(ads, keys, "left").join(sales, keys, "left")
    out = fill_zero(out, list(AD_SUMS) + list(SALES_SUMS))
    return out.withColumns(derived_measures()).select(*keys, *BASE_MEASURES)


def measures_by_month(wh: Warehouse) -> DataFrame:
    """The base measures for every (year, month) of the date dimension."""
    months = wh.dim_date.select("year", "month").distinct()
    return base_measures_by(wh, ["year", "month"], months)


# Attributes a saved filter setting can restrict, per fact.
AD_SLICES = ("brand", "region", "status")
SALES_SLICES = ("sales_channel",)


def _slice_patterns(attrs: tuple[str, ...]) -> list[tuple[bool, ...]]:
    return [tuple(bool(mask >> i & 1) for i in range(len(attrs))) for mask in range(1 << len(attrs))]


def _expand_wildcards(daily: DataFrame, attrs: tuple[str, ...]) -> DataFrame:
    """Each pre-aggregated row once per subset of ``attrs`` it could be
    selected by, with the other attributes set to null (= "all")."""
    variants = []
    for pattern in _slice_patterns(attrs):
        variants.append(
            F.struct(*[(F.col(a) if keep else F.lit(None).cast("string")).alias(a) for a, keep in zip(attrs, pattern)])
        )
    return daily.withColumn("_slice", F.explode(F.array(*variants))).select(
        "date_id", *[F.col(f"_slice.{a}").alias(f"sel_{a}") for a in attrs], *[c for c in daily.columns if c not in ("date_id", *attrs)]
    )


def _in_range(date_col: Column, lo: Column, hi: Column) -> Column:
    return (lo.isNull() | (date_col >= lo)) & (hi.isNull() | (date_col <= hi))


def slicer_settings(slicers: DataFrame) -> DataFrame:
    """Saved filter settings in the shape that :func:`selected_rows` takes."""
    return slicers.select("slicer_id", "date_from", "date_to", *[F.col(a).alias(f"sel_{a}") for a in AD_SLICES + SALES_SLICES])


def selected_rows(daily: DataFrame, settings: DataFrame, attrs: tuple[str, ...]) -> DataFrame:
    """The rows of ``daily`` that each setting selects by its ``date_from``,
    ``date_to`` and ``sel_`` columns of ``attrs`` (null selects all)."""
    expanded = _expand_wildcards(daily, attrs)
    cond = reduce(lambda a, b: a & b, [expanded[f"sel_{a}"].eqNullSafe(settings[f"sel_{a}"]) for a in attrs])
    return expanded.join(settings, cond).filter(_in_range(F.col("date_id"), F.col("date_from"), F.col("date_to")))


def measures_by_slicer(wh: Warehouse, slicers: DataFrame) -> DataFrame:
    """The base measures under each saved filter setting.

    Ad rows count when their date is in [date_from, date_to] (a null bound is
    open, a reversed range selects nothing) and brand, region and status equal
    the setting's non-null values; sales rows count by date and sales channel
    only, since brand, region and status sit on the campaign dimension.

    Facts are first reduced to one row per day and attribute combination.
    Each such row is then offered once for every subset of its attributes
    (null = "any"), which turns the filter match into an equi-join on
    (brand, region, status) with the settings; the date range is checked
    after the join. No setting is ever paired with rows it cannot select.
    """
    s = slicer_settings(slicers)
    ad_daily = wh.ads().groupBy("date_id", *AD_SLICES).agg(*ad_sum_columns())
    sales_daily = wh.sales().groupBy("date_id", *SALES_SLICES).agg(*sales_sum_columns())

    ads = selected_rows(ad_daily, s, AD_SLICES).groupBy("slicer_id").agg(*[F.sum(n).alias(n) for n in AD_SUMS])
    sales = selected_rows(sales_daily, s, SALES_SLICES).groupBy("slicer_id").agg(*[F.sum(n).alias(n) for n in SALES_SUMS])
    out = slicers.select("slicer_id").join(ads, "slicer_id", "left").join(sales, "slicer_id", "left")
    out = fill_zero(out, list(AD_SUMS) + list(SALES_SUMS))
    return out.withColumns(derived_measures()).select("slicer_id", *BASE_MEASURES)


def spend_measures_by_slicer(wh: Warehouse, slicers: DataFrame) -> DataFrame:
    """Spend, regional spend share and change from the month before under each
    saved filter setting.

    The share is of what the setting would select in all regions, 0 if that is 0.
    The month before runs from the first to the last day of the date dimension in
    the setting's range, both moved back one calendar month; its spend is null
    when there is no such day or no ad row. The sales channel has no effect.
    """
    days = wh.dim_date.agg(F.collect_set("date_id")).scalar()  # one entry per calendar day
    s = slicers.withColumn("days", days)
    s = s.withColumn("days", F.filter("days", lambda d: _in_range(d, F.col("date_from"), F.col("date_to"))))

    def selection(kind: str, start: Column, end: Column, region: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), start.alias("date_from"), end.alias("date_to"), region.alias("sel_region"))

    own, start, end = F.col("region"), F.col("date_from"), F.col("date_to")
    before = [shift_back_one_month(x) for x in (F.array_min("days"), F.array_max("days"))]
    selections = F.array(
        selection("own", start, end, own), selection("all_regions", start, end, F.lit(None).cast("string")), selection("before", *before, own)
    )
    s = s.select("slicer_id", F.col("brand").alias("sel_brand"), F.col("status").alias("sel_status"), F.inline(selections))
    s = s.where("kind <> 'before' or date_from is not null")
    daily = wh.ads().groupBy("date_id", *AD_SLICES).agg(F.sum("spend_inr").alias("spend"))
    sums = selected_rows(daily, s, AD_SLICES).groupBy("slicer_id").pivot("kind", ["own", "all_regions", "before"]).agg(F.sum("spend"))
    out = fill_zero(slicers.select("slicer_id").join(sums, "slicer_id", "left"), ["own", "all_regions"])
    own, before = F.col("own"), F.col("before")
    return out.select(
        "slicer_id", own.alias("total_spend"), ratio_or_zero(own, F.col("all_regions")).alias("spend_share"),
        before.alias("previous_month_spend"), ratio_or_null(own - before, before).alias("mom_spend_change"),
    )


def monthly_spend_change(ads: DataFrame) -> DataFrame:
    """Spend per calendar month with the previous calendar month's spend
    (null when that month has no ad rows) and the relative change (null when
    the previous spend is null or 0). ``ads`` are ad detail rows."""
    monthly = ads.groupBy(month_start(F.col("date_id")).alias("m")).agg(F.sum("spend_inr").alias("total_spend"))
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("total_spend").alias("previous_month_spend"))
    out = monthly.join(prev, "m", "left")
    change = ratio_or_null(F.col("total_spend") - F.col("previous_month_spend"), F.col("previous_month_spend"))
    return out.select(
        F.year("m").cast("int").alias("year"),
        F.month("m").cast("int").alias("month"),
        "total_spend",
        "previous_month_spend",
        change.alias("mom_spend_change"),
    )


def executive_kpis(wh: Warehouse) -> DataFrame:
    """One row: spend, store revenue, ROI, ROAS, and the spend change against
    the date-dimension range moved back one calendar month (month ends stay
    month ends)."""
    spark = wh.spark
    bounds = wh.dim_date.agg(F.struct(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))).scalar()
    lo, hi = shift_back_one_month(bounds.getField("lo")), shift_back_one_month(bounds.getField("hi"))
    ads = wh.ads()
    totals = ads.agg(
        F.struct(F.sum("spend_inr").alias("spend"), F.sum("conversion_value_inr").alias("value"))
    ).scalar()
    previous = ads.filter(F.col("date_id").between(lo, hi)).select(F.sum("spend_inr")).scalar()
    revenue = wh.sales().select(F.sum("total_sales_inr")).scalar()
    spend = F.coalesce(totals.getField("spend"), F.lit(0.0))
    value = F.coalesce(totals.getField("value"), F.lit(0.0))
    prev = F.coalesce(previous, F.lit(0.0))
    return spark.range(1).select(
        spend.alias("total_spend"),
        F.coalesce(revenue, F.lit(0.0)).alias("total_shopify_revenue"),
        ratio_or_zero(value - spend, spend).alias("roi"),
        ratio_or_zero(value, spend).alias("roas"),
        ratio_or_null(spend - prev, prev).alias("mom_spend_change"),
    )


def spend_share(df: DataFrame, total_col: str = "total_spend", within: list[str] | None = None) -> Column:
    """Share of ``total_col`` within groups of ``within`` (the whole frame
    when empty), 0 when the group's total is 0. Meant for aggregated frames,
    whose size is bounded by the dimension members."""
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    return ratio_or_zero(F.col(total_col), F.sum(total_col).over(w))


# Dimension columns each fact reaches (calendar through the date dimension,
# attributes through its own dimension).
CALENDAR_KEYS = ("date_id", "day_of_week", "week", "month", "month_name", "quarter", "year")
AD_KEYS = CALENDAR_KEYS + ("brand", "campaign_name", "status", "region")
SALES_KEYS = CALENDAR_KEYS + ("sales_channel",)
SALES_MEASURES = set(SALES_SUMS)
AD_MEASURES = set(AD_SUMS) | {"ctr", "cpc", "cpm", "roas", "roi", "conversion_rate", "spend_share",
                              "previous_month_spend", "mom_spend_change"}


def _members(values):
    if values is None:
        return None
    return [values] if isinstance(values, str) else list(values)


def measures(
    wh: Warehouse,
    names=BASE_MEASURES,
    by=(),
    date_from=None,
    date_to=None,
    brand=None,
    region=None,
    status=None,
    sales_channel=None,
    filter_sales_by_brand: bool = False,
) -> DataFrame:
    """Evaluate named measures grouped by dimension columns ``by`` under an
    inclusive date range and member filters (a value or a list of values).

    Filters flow from a dimension to its own fact only: brand, region and
    status filter ad rows; sales channel filters sales rows; brand reaches
    sales only with ``filter_sales_by_brand`` (through the channel's brand).
    Grouping a measure by a column its fact cannot reach raises
    ``ValueError``; groups with no rows are omitted. ``spend_share`` divides
    by the spend with the region filter and region grouping removed (all
    other filters kept). ``previous_month_spend`` needs ``year`` and
    ``month`` in ``by`` and reads the earlier month before the date filter;
    ``mom_spend_change`` is null when it is missing or 0.
    """
    names, by = list(names), list(by)
    sales_keys = SALES_KEYS + (("brand",) if filter_sales_by_brand else ())
    wants_ads = any(n in AD_MEASURES for n in names)
    wants_sales = any(n in SALES_MEASURES for n in names)
    unknown = [n for n in names if n not in AD_MEASURES | SALES_MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    if wants_ads and not set(by) <= set(AD_KEYS):
        raise ValueError(f"ad measures cannot be grouped by {sorted(set(by) - set(AD_KEYS))}")
    if wants_sales and not set(by) <= set(sales_keys):
        raise ValueError(f"sales measures cannot be grouped by {sorted(set(by) - set(sales_keys))}")
    if any(n in ("previous_month_spend", "mom_spend_change") for n in names) and not {"year", "month"} <= set(by):
        raise ValueError("previous_month_spend needs year and month in by")

    def in_dates(df):
        return in_period(df, date_from, date_to)

    def members(df, column, values):
        values = _members(values)
        return df if values is None else df.filter(F.col(column).isin(values))

    def ad_rows_filtered(with_dates=True, with_region=True):
        df = ad_rows(wh)
        df = in_dates(df) if with_dates else df
        df = members(members(df, "brand", brand), "status", status)
        return members(df, "region", region) if with_region else df

    parts = []
    if wants_ads:
        ads = ad_rows_filtered().groupBy(*by).agg(*ad_sum_columns())
        parts.append(("ads", ads))
    if wants_sales:
        sales = in_dates(sales_rows(wh))
        sales = members(sales, "sales_channel", sales_channel)
        if filter_sales_by_brand:
            sales = members(sales.drop("brand").withColumnRenamed("channel_brand", "brand"), "brand", brand)
        parts.append(("sales", sales.groupBy(*by).agg(*sales_sum_columns())))
    if by:
        out = parts[0][1]
        for _, other in parts[1:]:
            out = out.join(other, by, "full_outer")
    else:
        spark = wh.spark
        cols = []
        for kind, df in parts:
            sums = AD_SUMS if kind == "ads" else SALES_SUMS
            packed = df.select(F.struct(*sums).alias("s")).scalar()
            cols += [packed.getField(n).alias(n) for n in sums]
        out = spark.range(1).select(*cols)
    present = [n for n in list(AD_SUMS) + list(SALES_SUMS) if n in out.columns]
    out = fill_zero(out, present)
    if wants_ads:
        out = out.withColumns(derived_measures())
    if "spend_share" in names:
        other = [k for k in by if k != "region"]
        denom = ad_rows_filtered(with_region=False)
        if other:
            totals = denom.groupBy(*other).agg(F.sum("spend_inr").alias("_all_regions"))
            out = out.join(totals, other, "left")
            out = out.withColumn("spend_share", ratio_or_zero(F.col("total_spend"), F.col("_all_regions"))).drop("_all_regions")
        else:
            out = out.withColumn("spend_share", ratio_or_zero(F.col("total_spend"), denom.select(F.sum("spend_inr")).scalar()))
    if any(n in ("previous_month_spend", "mom_spend_change") for n in names):
        other = [k for k in by if k not in CALENDAR_KEYS]
        earlier = ad_rows_filtered(with_dates=False).groupBy(month_start(F.col("date_id")).alias("_m"), *other).agg(
            F.sum("spend_inr").alias("previous_month_spend")
        ).withColumn("_m", F.add_months("_m", 1))
        out = out.withColumn("_m", F.make_date("year", "month", F.lit(1))).join(earlier, ["_m", *other], "left").drop("_m")
        out = out.withColumn(
            "mom_spend_change",
            ratio_or_null(F.col("total_spend") - F.col("previous_month_spend"), F.col("previous_month_spend")),
        )
    return out.select(*by, *names)
