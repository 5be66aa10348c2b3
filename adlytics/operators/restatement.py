"""How report months grow as late export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.dates import month_start
from adlytics.functions.ratios import ratio_or_zero
from adlytics.operators.cleaning import ad_dedup_projection, first_arrivals, shop_dedup_projection


def _additions(arrivals: DataFrame, dataset: str) -> DataFrame:
    """Rows and amount per brand, report month and UTC month of arrival."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return arrivals.groupBy(
        F.lit(dataset).alias("dataset"),
        "brand",
        month_start(F.col("date")).alias("report_month"),
        month_start(utc_day).alias("load_month"),
    ).agg(F.count(F.lit(1)).alias("rows_added"), F.sum("amount").alias("amount_added_inr"))


def late_data_restatement(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """What each month of loading added to each report month's ad spend and
    store sales, the amount so far, and its share of the amount known today.

    ``ads`` and ``sales`` are raw exports. A row counts when its earliest copy
    loads. Rows without a load time form a null ``load_month`` that comes first.
    The windows run over the aggregated months, never over export rows.
    """
    added = _additions(first_arrivals(ad_dedup_projection(ads, carry=("loaded_at",)), "amount_spent_inr"), "ads").union(
        _additions(first_arrivals(shop_dedup_projection(sales, carry=("loaded_at",)), "total_sales_inr"), "sales")
    )
    loads = Window.partitionBy("dataset", "brand", "report_month").orderBy(F.asc_nulls_first("load_month"))
    to_date = F.sum("amount_added_inr").over(loads.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    final = F.sum("amount_added_inr").over(loads.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return added.withColumns({"amount_to_date_inr": to_date, "complete_share": ratio_or_zero(to_date, final)})
