"""The five-table star schema: a date dimension, a campaign dimension and a
sales-channel dimension shared by an ad fact and a sales fact.

Dimensions are numbered in a fixed text order so that ids are reproducible
for the same input. Facts keep one row per cleaned row (no grouping to a
campaign-day) and receive a unique row id. Dimension joins are plain equi
joins: adaptive execution turns them into broadcast joins once it has
measured the dimension, and falls back to a shuffled join (with skew
splitting) when a dimension is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.dates import calendar_columns
from adlytics.operators.cleaning import row_hashes
from adlytics.operators.numbering import number_rows

DIM_DATE_COLUMNS = ("date_id", "day_of_week", "week", "month", "month_name", "quarter", "year")
DIM_CAMPAIGN_COLUMNS = ("campaign_id", "brand", "campaign_name", "status", "region")
DIM_CHANNEL_COLUMNS = ("channel_id", "brand", "sales_channel")
FACT_CAMPAIGN_COLUMNS = (
    "perf_id",
    "date_id",
    "campaign_id",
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
FACT_SALES_COLUMNS = (
    "sale_id",
    "date_id",
    "channel_id",
    "order_id",
    "brand",
    "region",
    "total_sales_inr",
    "returns_inr",
    "total_orders",
    "net_revenue_inr",
)

TABLES = ("dim_date", "dim_campaign", "dim_channel", "fact_campaign_performance", "fact_sales")

# Partition column of the stored facts: first day of the report month.
MONTH_PARTITION = "report_month"


# Columns every ad detail row carries (fact row with campaign attributes).
AD_DETAIL_COLUMNS = (
    "date_id", "brand", "campaign_name", "status", "region",
    "spend_inr", "impressions", "clicks", "purchases", "conversion_value_inr",
    "ctr_pct", "cpc_inr", "cpm_inr", "roas", "roi_pct",
    "metric_recalc_flag", "is_unusual_spend", "is_unusual_cpc",
)

# Columns every sales detail row carries (fact row with channel attributes).
SALES_DETAIL_COLUMNS = (
    "date_id", "order_id", "brand", "channel_brand", "sales_channel", "region",
    "total_sales_inr", "returns_inr", "total_orders", "net_revenue_inr",
)


class Warehouse:
    """The five star-schema tables as DataFrames, plus each fact's rows with
    their dimension attributes (``ad_detail``, ``sales_detail``).

    Members may be given as DataFrames or as zero-argument functions that
    build them; a function runs on first use, so a job that reads only the
    detail rows never builds (or numbers) a dimension.

    When the warehouse is built from cleaned tables in the same job, the
    detail frames are the cleaned rows themselves: the fact is an inner join
    of those rows with a dimension built from them, so joining back would
    only return the same rows. When it is read from storage they are the
    fact joined to its dimension.
    """

    _MEMBERS = ("dim_date", "dim_campaign", "dim_channel", "fact_campaign_performance", "fact_sales", "ad_detail", "sales_detail")

    def __init__(self, dim_date, dim_campaign, dim_channel, fact_campaign_performance, fact_sales, ad_detail=None, sales_detail=None):
        self._given = dict(zip(self._MEMBERS, (dim_date, dim_campaign, dim_channel, fact_campaign_performance, fact_sales, ad_detail, sales_detail)))
        self._built: dict[str, DataFrame | None] = {}

    def _member(self, name: str) -> DataFrame | None:
        if name not in self._built:
            given = self._given[name]
            self._built[name] = given() if callable(given) and not isinstance(given, DataFrame) else given
        return self._built[name]

    dim_date = property(lambda self: self._member("dim_date"))
    dim_campaign = property(lambda self: self._member("dim_campaign"))
    dim_channel = property(lambda self: self._member("dim_channel"))
    fact_campaign_performance = property(lambda self: self._member("fact_campaign_performance"))
    fact_sales = property(lambda self: self._member("fact_sales"))
    ad_detail = property(lambda self: self._member("ad_detail"))
    sales_detail = property(lambda self: self._member("sales_detail"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or self.ads().sparkSession

    def ads(self) -> DataFrame:
        """Ad fact rows with brand, campaign_name, status and region."""
        if self.ad_detail is not None:
            return self.ad_detail
        return self.fact_campaign_performance.join(self.dim_campaign, "campaign_id", "inner").select(
            *AD_DETAIL_COLUMNS
        )

    def sales(self) -> DataFrame:
        """Sales fact rows with the channel's brand and sales channel."""
        if self.sales_detail is not None:
            return self.sales_detail
        channel = self.dim_channel.withColumnRenamed("brand", "channel_brand")
        return self.fact_sales.join(channel, "channel_id", "inner").select(*SALES_DETAIL_COLUMNS)


def build_dim_date(clean_ads: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Every date of either cleaned table, with calendar parts; gaps are not
    filled."""
    dates = clean_ads.select(F.col("date").alias("date_id")).union(
        clean_sales.select(F.col("date").alias("date_id"))
    ).distinct()
    return dates.withColumns(calendar_columns(F.col("date_id"))).select(*DIM_DATE_COLUMNS)


def build_dim_campaign(clean_ads: DataFrame) -> DataFrame:
    """Distinct (brand, campaign_name, status, region), numbered by brand,
    campaign_name, region, status in code-point order."""
    members = clean_ads.select("brand", "campaign_name", "status", "region").distinct()
    numbered = number_rows(members, ["brand", "campaign_name", "region", "status"], "campaign_id")
    return numbered.select(*DIM_CAMPAIGN_COLUMNS)


def build_dim_channel(clean_sales: DataFrame) -> DataFrame:
    """Distinct (brand, sales_channel), numbered in code-point order."""
    members = clean_sales.select("brand", "sales_channel").distinct()
    return number_rows(members, ["brand", "sales_channel"], "channel_id").select(*DIM_CHANNEL_COLUMNS)


def with_campaign_ids(ads: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Ad rows with the ``campaign_id`` of their campaign. Campaigns are found by
    hashes of their attributes: where the join needs a shuffle, it moves and sorts
    numbers instead of four texts a row."""
    hashes = row_hashes(["brand", "campaign_name", "status", "region"], "campaign")
    ids = dim_campaign.select("campaign_id", *hashes)
    return ads.select("*", *hashes).join(ids, ["campaign_1", "campaign_2"], "inner").drop("campaign_1", "campaign_2")


def build_fact_campaign(clean_ads: DataFrame, dim_campaign: DataFrame, metrics=FACT_CAMPAIGN_COLUMNS[3:]) -> DataFrame:
    """One row per cleaned ad row, keyed to its date and campaign, with the columns
    in ``metrics``."""
    return with_campaign_ids(clean_ads, dim_campaign).select(
        F.monotonically_increasing_id().alias("perf_id"),
        F.col("date").alias("date_id"),
        "campaign_id",
        *metrics,
    )


def build_fact_sales(clean_sales: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """One row per cleaned sales row, keyed to its date and channel, with net
    revenue (negative for return lines)."""
    keyed = clean_sales.join(dim_channel, ["brand", "sales_channel"], "inner")
    return keyed.select(
        F.monotonically_increasing_id().alias("sale_id"),
        F.col("date").alias("date_id"),
        "channel_id",
        "order_id",
        "brand",
        "region",
        "total_sales_inr",
        "returns_inr",
        "total_orders",
        (F.col("total_sales_inr") - F.col("returns_inr")).alias("net_revenue_inr"),
    )


def in_period(df: DataFrame, start, end) -> DataFrame:
    """Rows dated in [start, end] (either bound may be None). Detail rows of
    a stored warehouse carry their month partition column; the matching
    month predicate is added so the scan skips whole month folders, which
    Spark does not derive from a ``date_id`` range by itself."""
    if start is not None:
        df = df.filter(F.col("date_id") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("date_id") <= F.lit(end))
    if MONTH_PARTITION in df.columns:
        if start is not None:
            df = df.filter(F.col(MONTH_PARTITION) >= F.trunc(F.lit(start), "month"))
        if end is not None:
            df = df.filter(F.col(MONTH_PARTITION) <= F.trunc(F.lit(end), "month"))
    return df


def ad_detail_from_clean(clean_ads: DataFrame) -> DataFrame:
    """Cleaned ad rows in the shape of :meth:`Warehouse.ads`."""
    return clean_ads.withColumnRenamed("date", "date_id").select(*AD_DETAIL_COLUMNS)


def sales_detail_from_clean(clean_sales: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned sales rows in the shape of :meth:`Warehouse.sales`, with the columns
    in ``carry``; a channel member's brand is the sale's brand by construction."""
    return clean_sales.select(
        F.col("date").alias("date_id"),
        "order_id",
        "brand",
        F.col("brand").alias("channel_brand"),
        "sales_channel",
        "region",
        "total_sales_inr",
        "returns_inr",
        "total_orders",
        (F.col("total_sales_inr") - F.col("returns_inr")).alias("net_revenue_inr"),
        *carry,
    )


def build_warehouse(clean_ads: DataFrame, clean_sales: DataFrame, key_ads=build_fact_campaign) -> Warehouse:
    """All five tables from the two cleaned tables; each is built on first use.
    ``key_ads`` makes the ad fact from the cleaned ads and the campaign dimension."""
    cache: dict[str, DataFrame] = {}

    def dim_campaign():
        if "c" not in cache:
            cache["c"] = build_dim_campaign(clean_ads)
        return cache["c"]

    def dim_channel():
        if "s" not in cache:
            cache["s"] = build_dim_channel(clean_sales)
        return cache["s"]

    return Warehouse(
        dim_date=lambda: build_dim_date(clean_ads, clean_sales),
        dim_campaign=dim_campaign,
        dim_channel=dim_channel,
        fact_campaign_performance=lambda: key_ads(clean_ads, dim_campaign()),
        fact_sales=lambda: build_fact_sales(clean_sales, dim_channel()),
        ad_detail=lambda: ad_detail_from_clean(clean_ads),
        sales_detail=lambda: sales_detail_from_clean(clean_sales),
    )
