"""Data-quality audit of the cleaning stages.

Every count is taken at a named stage of :class:`CleaningStages`. Each
dataset's counts come from one-row global aggregates (partial aggregation
per task, no row shuffle); the stages share the dedup shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.ratios import round_half_up
from adlytics.functions.text import UNKNOWN
from adlytics.operators.cleaning import AD_LABELS, AD_METRICS, SHOP_LABELS, SHOP_METRICS, CleaningStages, numeric_cell_counts

QUALITY_COLUMNS = (
    "dataset", "raw_rows", "duplicate_rows", "duplicate_pct", "rows_after_dedup", "invalid_date_rows",
    "clean_rows", "first_date", "last_date", "negative_cells", "unknown_campaign_names", "corrected_rows",
    "unusual_spend_rows", "unusual_cpc_rows",
)


def _scalar(df: DataFrame, expr: Column) -> Column:
    return df.select(expr).scalar()


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(1)


def quality_row(dataset: str, stages: CleaningStages, metrics, ads: bool) -> DataFrame:
    """One audit row for one dataset."""
    spark = stages.raw.sparkSession
    raw_rows = _scalar(stages.raw, F.count(F.lit(1)))
    dedup_rows = _scalar(stages.deduplicated, F.count(F.lit(1)))
    dated = stages.dated
    neg = reduce(lambda a, b: a + b, [F.count_if(F.col(f"{raw}__value") < 0) for raw, _ in metrics])
    dated_stats = dated.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
            neg.alias("neg"),
        )
    ).scalar()
    if ads:
        clean = stages.clean
        ad_stats = clean.agg(
            F.struct(
                F.count_if(F.col("campaign_name") == UNKNOWN).alias("unknown"),
                F.sum("metric_recalc_flag").alias("corrected"),
                F.sum("is_unusual_spend").alias("spend"),
                F.sum("is_unusual_cpc").alias("cpc"),
            )
        ).scalar()
        extra = [
            ad_stats.getField("unknown").cast("long").alias("unknown_campaign_names"),
            F.coalesce(ad_stats.getField("corrected"), F.lit(0)).cast("long").alias("corrected_rows"),
            F.coalesce(ad_stats.getField("spend"), F.lit(0)).cast("long").alias("unusual_spend_rows"),
            F.coalesce(ad_stats.getField("cpc"), F.lit(0)).cast("long").alias("unusual_cpc_rows"),
        ]
    else:
        extra = [F.lit(None).cast("long").alias(c) for c in QUALITY_COLUMNS[-4:]]
    row = _one_row(spark).select(
        F.lit(dataset).alias("dataset"),
        raw_rows.alias("raw_rows"),
        dedup_rows.alias("rows_after_dedup"),
        dated_stats.getField("n").alias("clean_rows"),
        dated_stats.getField("first").alias("first_date"),
        dated_stats.getField("last").alias("last_date"),
        dated_stats.getField("neg").cast("long").alias("negative_cells"),
        *extra,
    )
    row = row.withColumns(
        {
            "duplicate_rows": F.col("raw_rows") - F.col("rows_after_dedup"),
            "invalid_date_rows": F.col("rows_after_dedup") - F.col("clean_rows"),
        }
    ).withColumn(
        "duplicate_pct",
        F.when(
            F.col("raw_rows") > 0,
            round_half_up(F.col("duplicate_rows") * 100.0 / F.col("raw_rows"), 1),
        ).otherwise(F.lit(0.0)),
    )
    return row.select(*QUALITY_COLUMNS)


def quality_report(ads: CleaningStages, sales: CleaningStages) -> DataFrame:
    """One audit row per dataset ('ads', 'sales') with stage counts. The
    cleaned row count equals the dated row count: no later stage drops rows."""
    return quality_row("ads", ads, AD_METRICS, True).unionByName(quality_row("sales", sales, SHOP_METRICS, False))


def numeric_profile(ads: CleaningStages, sales: CleaningStages) -> DataFrame:
    """Per dataset and numeric column: missing, negative and zero-filled cells
    after dedup and date filtering."""
    parts = []
    for dataset, stages, metrics in (("ads", ads, AD_METRICS), ("sales", sales, SHOP_METRICS)):
        counts = stages.dated.agg(*numeric_cell_counts(stages.dated, metrics))
        stack = ", ".join(
            f"'{name}', `{name}__missing`, `{name}__negative`, `{name}__filled`" for _, name in metrics
        )
        parts.append(
            counts.selectExpr(
                f"'{dataset}' as dataset",
                f"stack({len(metrics)}, {stack}) as (column_name, missing_cells, negative_cells, filled_zero_cells)",
            )
        )
    return parts[0].unionByName(parts[1])


def unknown_profile(clean_ads: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Per dataset and text column of the cleaned tables: cells equal to
    'Unknown' and the table's row count."""
    parts = []
    for dataset, clean, labels in (("ads", clean_ads, AD_LABELS), ("sales", clean_sales, SHOP_LABELS)):
        names = [name for _, name in labels]
        counts = clean.agg(
            F.count(F.lit(1)).alias("clean_rows"),
            *[F.count_if(F.col(n) == UNKNOWN).alias(n) for n in names],
        )
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        parts.append(
            counts.selectExpr(
                f"'{dataset}' as dataset",
                f"stack({len(names)}, {stack}) as (column_name, unknown_cells)",
                "clean_rows",
            )
        )
    return parts[0].unionByName(parts[1])
