"""A stored star schema that grows with the export files that land.

Each run takes the files that are not yet in the ledger, drops rows that an
earlier file already brought, and stores what is new as one batch: facts, new
dimension members, the totals of the days that changed, and the moments that the
outlier flags need. Members keep the ids they were given. Last, the run enters its
files in the ledger, those of both exports at once. That commits the batch:

* readers only see batches of the ledger, so a run that stops earlier leaves
  nothing behind that counts, and the next run takes the same files again;
* files of the ledger are never read again.

A stored fact carries two hashes of its export row. A new row is compared with
the hashes of the report months it falls in, not with whole rows.

Outlier flags are judged against all ad rows, so every new row moves the limits.
They are computed when facts are read, from moments that were summed up per batch:
no fact is rewritten for them. Ratios are computed on reading, too.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.dates import calendar_columns, parse_day_first
from adlytics.operators.cleaning import (
    CLEAN_AD_COLUMNS, CLEAN_SHOP_COLUMNS, OUTLIER_Z, ad_dedup_projection, ad_metric_repairs, add_row_metrics, row_hashes, shop_dedup_projection, shop_repairs,
)
from adlytics.operators.numbering import number_rows
from adlytics.operators.warehouse import AD_DETAIL_COLUMNS, DIM_DATE_COLUMNS, FACT_CAMPAIGN_COLUMNS, FACT_SALES_COLUMNS, SALES_DETAIL_COLUMNS, Warehouse, with_campaign_ids
from adlytics.sources.storage import Scratch, path_exists

CAMPAIGN = ("brand", "campaign_name", "region", "status")
CHANNEL = ("brand", "sales_channel")
DAY = ("date", "brand", "region")
AD_SUMS = ("spend_inr", "impressions", "clicks", "purchases", "conversion_value_inr")
SALES_SUMS = ("total_sales_inr", "returns_inr", "total_orders")
MEASURES = ("spend_inr", "cpc_inr")


def _doubles(*names: str) -> str:
    return ", ".join(f"{x} double" for x in names)


#: Stored tables. All are split by ``batch``, the facts also by ``report_month``.
TABLES = {
    "ad_facts": f"key_1 bigint, key_2 bigint, perf_id bigint, date_id date, campaign_id bigint, {_doubles(*AD_SUMS)}, metric_recalc_flag int",
    "sales_facts": f"key_1 bigint, key_2 bigint, sale_id bigint, date_id date, channel_id bigint, order_id string, brand string, region string, {_doubles(*SALES_SUMS)}, net_revenue_inr double",
    "campaigns": "campaign_id bigint, brand string, campaign_name string, region string, status string, first_loaded_at timestamp",
    "channels": "channel_id bigint, brand string, sales_channel string, first_loaded_at timestamp",
    "dates": "date_id date, day_of_week int, week int, month int, month_name string, quarter int, year int",
    "daily_totals": f"date date, brand string, region string, ad_rows bigint, {_doubles(*AD_SUMS)}, sales_rows bigint, {_doubles(*SALES_SUMS)}, last_changed_at timestamp, campaigns binary",
    "moments": f"n bigint, {_doubles(*(f'{m}_{x}' for m in MEASURES for x in ('mean', 'm2')))}",
}
FACTS = ("ad_facts", "sales_facts")


class LandedWarehouse:
    """The warehouse stored under ``root``, a folder that all executors share. One
    run at a time may add to it; any number of readers see what is committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        #: The committed batches while a run builds on them.
        self._before: list[int] | None = None

    # -- what is stored

    def ledger(self) -> DataFrame:
        """``dataset``, ``export_file``, ``loaded_at`` and ``batch`` of all files done."""
        return self._read("ledger", "dataset string, export_file string, loaded_at timestamp, batch bigint")

    def stored(self, table: str) -> DataFrame:
        """All rows of the committed batches of a table."""
        batches = self._before if self._before is not None else self._committed()
        parts = ", batch bigint" + (", report_month date" if table in FACTS else "")
        return self._read(table, TABLES[table] + parts).where(F.col("batch").isin(batches))

    def _ads(self) -> DataFrame:
        """The stored ad facts with their ratios."""
        return add_row_metrics(self.stored("ad_facts"))

    def _committed(self) -> list[int]:
        return [r.batch for r in self.ledger().select("batch").distinct().collect()]  # one number per run

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.root}/{table}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def daily_totals(self) -> DataFrame:
        """Ad and sales totals per ``date``, ``brand`` and ``region``, 0 where there
        are no rows, and when the latest of their rows arrived."""
        return self._days().drop("campaigns")

    def active_campaigns(self, first: dt.date, last: dt.date, by: tuple[str, ...] = ("brand",)) -> DataFrame:
        """About how many campaign names had ad rows from ``first`` to ``last``, by
        brand, region or date. Each day keeps a small sketch of its names; the sketches
        of any days can be joined, so no fact is read."""
        days = self._days().where((F.col("date") >= first) & (F.col("date") <= last) & (F.col("ad_rows") > 0))
        return days.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("campaigns")).alias("active_campaigns"))

    def _days(self) -> DataFrame:
        """The newest totals of each day."""
        totals = self.stored("daily_totals")
        newest = totals.groupBy("date").agg(F.max("batch").alias("batch"))
        return totals.join(newest, ["date", "batch"]).drop("batch")

    def members(self) -> DataFrame:
        """All campaigns and channels with their ids, when each was first seen, its
        number of facts and their summed spend or sales."""
        ads = self._ads().groupBy("campaign_id").agg(F.count("*").alias("fact_rows"), F.sum("spend_inr").alias("amount_inr"))
        sales = self.stored("sales_facts").groupBy("channel_id").agg(F.count("*").alias("fact_rows"), F.sum("total_sales_inr").alias("amount_inr"))
        none = F.lit(None).cast("string")
        campaigns = self.stored("campaigns").join(ads, "campaign_id").select(
            F.lit("campaign").alias("dimension"), F.col("campaign_id").alias("member_id"), "brand", "campaign_name", "status", "region",
            none.alias("sales_channel"), "first_loaded_at", "fact_rows", "amount_inr",
        )
        channels = self.stored("channels").join(sales, "channel_id").select(
            F.lit("channel").alias("dimension"), F.col("channel_id").alias("member_id"), "brand", *[none.alias(x) for x in ("campaign_name", "status", "region")],
            "sales_channel", "first_loaded_at", "fact_rows", "amount_inr",
        )
        return campaigns.union(channels)

    def warehouse(self) -> Warehouse:
        """The five tables, for all views, measures and reports."""
        ads = self._ads().withColumns(self._flags())
        sales, campaigns, channels = self.stored("sales_facts"), self.stored("campaigns"), self.stored("channels")
        channel = channels.select("channel_id", "sales_channel", F.col("brand").alias("channel_brand"))
        return Warehouse(
            dim_date=self.stored("dates").select(*DIM_DATE_COLUMNS),
            dim_campaign=campaigns.select("campaign_id", "brand", "campaign_name", "status", "region"),
            dim_channel=channels.select("channel_id", "brand", "sales_channel"),
            fact_campaign_performance=ads.select(*FACT_CAMPAIGN_COLUMNS),
            fact_sales=sales.select(*FACT_SALES_COLUMNS),
            ad_detail=lambda: ads.join(campaigns.drop("batch"), "campaign_id").select(*AD_DETAIL_COLUMNS, "report_month"),
            sales_detail=lambda: sales.join(channel, "channel_id").select(*SALES_DETAIL_COLUMNS, "report_month"),
        )

    def clean_ads(self) -> DataFrame:
        """The cleaned ad table: what one cleaning of all files done would give."""
        return self.warehouse().ads().withColumnRenamed("date_id", "date").select(*CLEAN_AD_COLUMNS)

    def clean_sales(self) -> DataFrame:
        """The cleaned sales table."""
        return self.warehouse().sales().withColumnRenamed("date_id", "date").select(*CLEAN_SHOP_COLUMNS)

    def alerts_of(self, batch: int) -> DataFrame:
        """The ad rows of a batch that were outliers among all rows up to then."""
        rows = self._ads().where(F.col("batch") == batch).withColumns(self._flags(batch)).where("is_unusual_spend + is_unusual_cpc > 0")
        kind = F.when(F.col("is_unusual_spend") == 1, "spend").otherwise("cpc").alias("alert_type")
        return rows.join(self.stored("campaigns").drop("batch"), "campaign_id").select(*AD_DETAIL_COLUMNS, kind)

    def _flags(self, until: int | None = None) -> dict[str, Column]:
        """Whether a row's spend and cost per click are outliers among all ad rows,
        or among those of the batches up to ``until``."""
        moments = self.stored("moments").where("n > 0")
        batches = (moments.where(F.col("batch") <= until) if until else moments).collect()  # a row per run
        total, flags = sum(b.n for b in batches), {}
        for measure, flag in zip(MEASURES, ("is_unusual_spend", "is_unusual_cpc"), strict=True):
            mean = sum(b.n * b[f"{measure}_mean"] for b in batches) / max(total, 1)
            squares = sum(b[f"{measure}_m2"] + b.n * (b[f"{measure}_mean"] - mean) ** 2 for b in batches)
            deviation = (squares / max(total, 1)) ** 0.5
            unusual = F.abs(F.col(measure) - mean) > OUTLIER_Z * deviation if deviation else F.lit(False)
            flags[flag] = unusual.cast("int")
        return flags

    # -- runs

    def run(self, ads: DataFrame, sales: DataFrame) -> int | None:
        """Fold the files of both exports in that the ledger lacks.

        ``ads`` and ``sales`` hold the rows of all landed files. Where they are laid
        out in a folder per ``export_file``, only new files are opened. A run takes
        all new files, so files must land in the order of their ``loaded_at``.
        Returns the batch, or None if there was no new file.
        """
        done = self.ledger()
        files = {}
        for dataset, landed in (("ads", ads), ("sales", sales)):
            known = done.where(F.col("dataset") == dataset).select("export_file")
            names = landed.select("export_file", "loaded_at").distinct().join(known, "export_file", "left_anti")
            files[dataset] = [(dataset, r.export_file, r.loaded_at) for r in names.collect()]  # a name per new file
        if not any(files.values()):
            return None
        new = {
            dataset: rows.where(F.col("export_file").isin([x[1] for x in files[dataset]]))
            for dataset, rows in (("ads", ads), ("sales", sales)) if files[dataset]
        }
        return self.fold(new, files["ads"] + files["sales"])

    def fold(self, exports: dict[str, DataFrame], files: list[tuple]) -> int:
        """Store what is new in the rows of ``exports`` ('ads', 'sales' or both) as one
        batch, and enter where they came from (``dataset``, ``export_file``,
        ``loaded_at``) in the ledger."""
        scratch, self._before = Scratch(self.spark, "landed-warehouse"), self._committed()
        batch = max([time.time_ns(), *[x + 1 for x in self._before]])  # batches ascend even if a clock goes back
        try:
            new = {}
            if "ads" in exports:
                ads = scratch.keep(self._new_ads(exports["ads"]))
                new["ads"] = add_row_metrics(ads)
                campaigns = self._with_new_members(ads, "campaigns", "campaign_id", CAMPAIGN, batch)
                self._write_facts("ad_facts", "perf_id", with_campaign_ids(ads, campaigns), batch)
                self._write("moments", _moments(new["ads"]), batch)
            if "sales" in exports:
                new["sales"] = sales = scratch.keep(self._new_sales(exports["sales"]))
                channels = self._with_new_members(sales, "channels", "channel_id", CHANNEL, batch)
                self._write_facts("sales_facts", "sale_id", sales.join(channels, list(CHANNEL)), batch)
            self._write("daily_totals", self._changed_days(new), batch)
            days = reduce(DataFrame.union, [x.select(F.col("date").alias("date_id")) for x in new.values()]).distinct()
            days = days.join(self.stored("dates").select("date_id"), "date_id", "left_anti")
            self._write("dates", days.withColumns(calendar_columns(F.col("date_id"))), batch)
            self._commit(files, batch)
        finally:
            self._before = None
        scratch.clear()
        return batch

    def _commit(self, files: list[tuple], batch: int) -> None:
        rows = self.spark.createDataFrame([(*x, batch) for x in files], "dataset string, export_file string, loaded_at timestamp, batch bigint")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def _write(self, table: str, rows: DataFrame, batch: int) -> None:
        columns = [x.split()[0] for x in TABLES[table].split(", ")]
        rows.select(*columns).write.parquet(f"{self.root}/{table}/batch={batch}")

    def _write_facts(self, table: str, row_id: str, rows: DataFrame, batch: int) -> None:
        """Facts go to a folder per report month, sorted by date, by the tasks that keyed
        them. Row ids go on after the highest one stored."""
        last = self.stored(table).agg(F.max(row_id)).first()[0]
        columns = [x.split()[0] for x in TABLES[table].split(", ")]
        numbered = rows.withColumnRenamed("date", "date_id").withColumn(row_id, F.monotonically_increasing_id() + (0 if last is None else last + 1))
        by_month = numbered.select(*columns, F.trunc("date_id", "month").alias("report_month"))
        by_month.sortWithinPartitions("report_month", "date_id").write.partitionBy("report_month").parquet(f"{self.root}/{table}/batch={batch}")

    def _new_ads(self, raw: DataFrame) -> DataFrame:
        rows = self._unseen(ad_dedup_projection(raw, carry=("loaded_at",)), "ad_facts")
        return ad_metric_repairs(rows, ("loaded_at", "key_1", "key_2"))

    def _new_sales(self, raw: DataFrame) -> DataFrame:
        rows = self._unseen(shop_dedup_projection(raw, carry=("loaded_at",)), "sales_facts")
        return shop_repairs(rows, ("loaded_at", "key_1", "key_2")).withColumn("net_revenue_inr", F.col("total_sales_inr") - F.col("returns_inr"))

    def _unseen(self, keys: DataFrame, facts: str) -> DataFrame:
        """Distinct, validly dated rows that no stored fact comes from, at the load
        time of their earliest copy."""
        compared = [x for x in keys.columns if x != "loaded_at"]
        rows = keys.groupBy(*compared).agg(F.min("loaded_at").alias("loaded_at")).withColumn("date", parse_day_first("report_date")).where("date is not null")
        rows = rows.select("*", *row_hashes(compared))
        stored = self.stored(facts)
        if stored.isEmpty():
            return rows
        months = [r[0] for r in keys.select(F.trunc(parse_day_first("report_date"), "month")).distinct().collect()]  # a value per month
        return rows.join(stored.where(F.col("report_month").isin([x for x in months if x])).select("key_1", "key_2"), ["key_1", "key_2"], "left_anti")

    def _with_new_members(self, rows: DataFrame, table: str, member_id: str, attributes: tuple[str, ...], batch: int) -> DataFrame:
        """Gives new members the next ids, by their first load time and then by
        their attributes, and returns the ids of all members."""
        known = self.stored(table).select(member_id, *attributes)
        last = known.agg(F.max(member_id)).first()[0] or 0
        seen = rows.groupBy(*attributes).agg(F.min("loaded_at").alias("first_loaded_at")).join(known, list(attributes), "left_anti")
        numbered = number_rows(seen, ["first_loaded_at", *attributes], member_id)
        self._write(table, numbered.withColumn(member_id, F.col(member_id) + last), batch)
        added = self.spark.read.schema(TABLES[table]).parquet(f"{self.root}/{table}/batch={batch}")
        return known.union(added.select(member_id, *attributes))

    def _changed_days(self, new: dict[str, DataFrame]) -> DataFrame:
        """The totals of all days that have new rows."""
        added = []
        for dataset, count, sums, other in (("ads", "ad_rows", AD_SUMS, ("sales_rows", *SALES_SUMS)), ("sales", "sales_rows", SALES_SUMS, ("ad_rows", *AD_SUMS))):
            if dataset in new:
                names = F.hll_sketch_agg("campaign_name") if dataset == "ads" else F.first(F.lit(None).cast("binary"))
                rows = new[dataset].groupBy(*DAY).agg(F.count("*").alias(count), *[F.sum(x).alias(x) for x in sums], F.max("loaded_at").alias("last_changed_at"), names.alias("campaigns"))
                added.append(rows.withColumns({x: F.lit(0).cast("bigint" if x.endswith("_rows") else "double") for x in other}))
        added = reduce(DataFrame.unionByName, added)
        before = self._days().join(added.select("date").distinct(), "date", "left_semi")
        sums = [F.sum(x).alias(x) for x in ("ad_rows", *AD_SUMS, "sales_rows", *SALES_SUMS)]
        return before.unionByName(added).groupBy(*DAY).agg(*sums, F.max("last_changed_at").alias("last_changed_at"), F.hll_union_agg("campaigns").alias("campaigns"))


def _moments(ads: DataFrame) -> DataFrame:
    """Number of rows, and mean and summed squared deviation of each measure."""
    per_measure = [[F.coalesce(F.avg(m), F.lit(0.0)).alias(f"{m}_mean"), F.coalesce(F.var_pop(m) * F.count("*"), F.lit(0.0)).alias(f"{m}_m2")] for m in MEASURES]
    return ads.agg(F.count("*").alias("n"), *[x for pair in per_measure for x in pair])
