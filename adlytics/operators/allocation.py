"""ROAS-weighted budget split.

Each brand-region pair with spend gets a weight equal to its historical ROAS
in thousandths (an integer), or 0 when its historical ROI is negative. A
budget B is split as floor(B * w / W); the rupees left over go one each to
the largest remainders (ties by brand, then region), so the amounts are
integers that sum exactly to B. With no positive weight every amount is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.dates import month_start
from adlytics.operators.insights import historical_roas
from adlytics.operators.warehouse import Warehouse

ALL_REGIONS = "All regions"


def roas_weight(historical: DataFrame) -> Column:
    """Integer weight of a historical ROAS row."""
    w = F.round(F.col("historical_roas") * 1000).cast("long")
    return F.when(F.col("historical_roi_pct") < 0, F.lit(0).cast("long")).otherwise(F.greatest(w, F.lit(0).cast("long")))


def _reason(amount: Column, weight: Column, total: Column) -> Column:
    return (
        F.when(total == 0, F.lit("no brand-region has a positive ROAS weight; nothing allocated"))
        .when(weight == 0, F.lit("negative historical ROI; excluded from the split"))
        .otherwise(F.concat(F.lit("share of ROAS weight "), weight.cast("string"), F.lit(" of "), total.cast("string")))
    )


def split_budget(candidates: DataFrame, group: str, budget: str) -> DataFrame:
    """Largest-remainder split of ``budget`` over the rows of each ``group``;
    rows need brand, region, historical_roas and historical_roi_pct. Windows
    run over one request's candidates, at most one per brand-region pair."""
    per_group = Window.partitionBy(group)
    w = candidates.withColumn("_weight", roas_weight(candidates))
    w = w.withColumn("_weight_total", F.sum("_weight").over(per_group))
    share = F.col(budget).cast("long") * F.col("_weight")
    w = w.withColumns(
        {
            "_base": F.when(F.col("_weight_total") > 0, F.floor(share / F.col("_weight_total")).cast("long")).otherwise(F.lit(0).cast("long")),
            "_rem": F.when(F.col("_weight_total") > 0, F.pmod(share, F.col("_weight_total"))).otherwise(F.lit(0).cast("long")),
        }
    )
    w = w.withColumn(
        "_left", F.when(F.col("_weight_total") > 0, F.col(budget).cast("long") - F.sum("_base").over(per_group)).otherwise(F.lit(0).cast("long"))
    )
    order = Window.partitionBy(group).orderBy(F.desc("_rem"), F.asc("brand"), F.asc("region"))
    w = w.withColumn("_pos", F.row_number().over(order))
    amount = (F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))).cast("long")
    w = w.withColumn("amount_inr", amount)
    return w.withColumns(
        {
            "allocation_pct": F.col("amount_inr") * 100.0 / F.col(budget),
            "reason": _reason(F.col("amount_inr"), F.col("_weight"), F.col("_weight_total")),
        }
    ).drop("_weight", "_weight_total", "_base", "_rem", "_left", "_pos")


def allocate_budget(wh: Warehouse, budget: int = 500_000, region: str | None = None) -> DataFrame:
    """Split one budget across the brand-region pairs (of one region, or all)."""
    hist = historical_roas(wh, region if region not in (None, ALL_REGIONS) else None)
    cand = hist.withColumns({"_req": F.lit(0), "_budget": F.lit(budget).cast("long")})
    out = split_budget(cand, "_req", "_budget")
    return out.select("brand", "region", "historical_roas", "amount_inr", "allocation_pct", "reason")


def allocate_requests(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Split every saved budget request. A request for one region sees only
    that region's rows; 'All regions' sees every row. Each historical row is
    offered under its own region and under 'All regions', so requests meet
    their candidates through an equi-join."""
    hist = historical_roas(wh)
    offered = hist.withColumn("region_filter", F.explode(F.array(F.col("region"), F.lit(ALL_REGIONS))))
    cand = requests.select("request_id", "budget_inr", "region_filter").join(offered, "region_filter", "inner")
    out = split_budget(cand, "request_id", "budget_inr")
    return out.select("request_id", "brand", "region", "historical_roas", "amount_inr", "allocation_pct", "reason")


def budget_backtest(wh: Warehouse) -> DataFrame:
    """Splits each past month's spend by the results of all earlier months.

    One row per month and brand-region pair with spend in that month and before
    it. A pair's weight is its earlier ROAS, or 0 if it returned less than was
    spent; the month's spend over these pairs is split by weight (all 0 without
    any weight). The value assumes that each pair returns as much per rupee as it
    did. Windows run over one row per month and pair.
    """
    pair = ["brand", "region"]
    monthly = wh.ads().groupBy(month_start(F.col("date_id")).alias("m"), *pair).agg(
        F.sum("spend_inr").alias("actual_spend_inr"), F.sum("conversion_value_inr").alias("actual_value_inr")
    )
    earlier = Window.partitionBy(*pair).orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    known = monthly.withColumns({"_spend": F.sum("actual_spend_inr").over(earlier), "_value": F.sum("actual_value_inr").over(earlier)})
    known = known.where("actual_spend_inr > 0 and _spend > 0").withColumn("past_roas", F.col("_value") / F.col("_spend"))
    month = Window.partitionBy("m")
    weight = F.when(F.col("past_roas") >= 1, F.col("past_roas")).otherwise(0.0)
    split = known.withColumn("_weight", weight).withColumns({"_weights": F.sum("_weight").over(month), "_budget": F.sum("actual_spend_inr").over(month)})
    suggested = F.when(F.col("_weights") > 0, F.col("_budget") * F.col("_weight") / F.col("_weights")).otherwise(0.0)
    return split.withColumn("suggested_spend_inr", suggested).select(
        F.year("m").alias("year"), F.month("m").alias("month"), *pair, "actual_spend_inr", "actual_value_inr", "past_roas", "suggested_spend_inr",
        (F.col("suggested_spend_inr") * F.col("actual_value_inr") / F.col("actual_spend_inr")).alias("expected_value_inr"),
    )
