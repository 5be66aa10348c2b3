"""Export files read as streams into a stored warehouse.

Each micro-batch is folded into a :class:`LandedWarehouse`, which knows all rows
before it by their stored hashes. So the stream itself keeps no state, however long
it runs, and a row that repeats months later is still dropped. The warehouse's
ledger names the micro-batches done: one that is replayed after a stop changes
nothing. Which files are done is kept in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.ratios import ratio_or_null, round_half_up
from adlytics.sources.exports import AD_EXPORT_SCHEMA, SHOP_EXPORT_SCHEMA
from adlytics.streaming.landed_warehouse import LandedWarehouse


def fold_landed(spark: SparkSession, landing: str, work: str, dataset: str, files_at_once: int = 8, after=None) -> LandedWarehouse:
    """Read all files below ``landing`` that earlier calls have not read, and fold
    them into the warehouse in ``work``, which is returned.

    ``dataset`` is 'ads' or 'sales'. ``after`` is called with the warehouse and the
    batch of each micro-batch, once more if that one is replayed.
    """
    stored = LandedWarehouse(spark, f"{work}/warehouse")
    schema = {"ads": AD_EXPORT_SCHEMA, "sales": SHOP_EXPORT_SCHEMA}[dataset]

    def fold(rows: DataFrame, number: int) -> None:
        done = stored.ledger().where(F.col("export_file") == f"micro-batch {number}").first()
        batch = done.batch if done else stored.fold({dataset: rows}, [(dataset, f"micro-batch {number}", None)])
        if after:
            after(stored, batch)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).option("latestFirst", False).parquet(landing)
    query = stream.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(fold).trigger(availableNow=True).start()
    query.awaitTermination()
    return stored


def ad_brand_days(spark: SparkSession, landing: str, work: str, files_at_once: int = 8) -> DataFrame:
    """Ad totals per report day and brand after all landed files."""
    days = fold_landed(spark, landing, work, "ads", files_at_once).daily_totals().where("ad_rows > 0")
    return days.groupBy("date", "brand").agg(
        *[F.sum(f"{x}").alias(f"total_{x}") for x in ("spend_inr", "impressions", "clicks", "purchases", "conversion_value_inr")],
        F.sum("ad_rows").alias("row_count"),
    )


def sales_brand_days(spark: SparkSession, landing: str, work: str, files_at_once: int = 8) -> DataFrame:
    """Store totals per report day and brand after all landed files, with the average
    order value (null when there are no orders)."""
    days = fold_landed(spark, landing, work, "sales", files_at_once).daily_totals().where("sales_rows > 0")
    sales, returns = F.sum("total_sales_inr"), F.sum("returns_inr")
    totals = days.groupBy(F.col("date").alias("date_id"), "brand").agg(
        sales.alias("total_sales_inr"), returns.alias("returns_inr"), (sales - returns).alias("net_revenue_inr"), F.sum("total_orders").alias("total_orders")
    )
    return totals.withColumn("avg_order_value_inr", round_half_up(ratio_or_null(F.col("total_sales_inr"), F.col("total_orders")), 2))


def spend_alerts(spark: SparkSession, landing: str, work: str, files_at_once: int = 8) -> DataFrame:
    """Every ad row whose spend or cost per click was unusual when it arrived, judged
    by all rows up to then, with the kind of alert. Alerts stay as they were raised."""

    def raise_alerts(stored: LandedWarehouse, batch: int) -> None:
        stored.alerts_of(batch).write.mode("overwrite").parquet(f"{work}/alerts/batch={batch}")

    fold_landed(spark, landing, work, "ads", files_at_once, raise_alerts)
    return spark.read.parquet(f"{work}/alerts")
