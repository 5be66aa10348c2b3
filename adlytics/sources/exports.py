"""Raw export scans.

Exports are read with every column as text, exactly as delivered: nothing is
trimmed, parsed or deduplicated at read time. Parquet landings are read with
their own (string) schema; CSV landings get an explicit all-string schema so
that no type inference runs over the data.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.sources.storage import path_exists

# Export columns of the ad platform file, in delivery order. All of them take
# part in deduplication; ``reach`` is not used by any report.
AD_EXPORT_COLUMNS = (
    "data_source_name",
    "report_date",
    "campaign_name",
    "campaign_effective_status",
    "country_funnel",
    "amount_spent_inr",
    "impressions",
    "clicks_all",
    "purchases",
    "purchases_conversion_value_inr",
    "reach",
)

# Export columns of the web shop file, in delivery order.
SHOP_EXPORT_COLUMNS = (
    "data_source_name",
    "report_date",
    "order_id",
    "sales_channel",
    "country_funnel",
    "total_sales_inr",
    "returns_inr",
    "orders",
)

# Export columns that no report uses; files may lack them.
OPTIONAL_COLUMNS = ("reach",)

# Columns added when a file lands: its name and load time.
LANDING_COLUMNS = ("export_file", "loaded_at")


def _landing_schema(columns) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    fields.append(T.StructField("export_file", T.StringType(), True))
    fields.append(T.StructField("loaded_at", T.TimestampType(), True))
    return T.StructType(fields)


AD_EXPORT_SCHEMA = _landing_schema(AD_EXPORT_COLUMNS)
SHOP_EXPORT_SCHEMA = _landing_schema(SHOP_EXPORT_COLUMNS)


def table_path(source_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def require_tables(spark: SparkSession, source_dir: str, names) -> None:
    """Fail early, naming the table, when an input table is absent."""
    paths = [table_path(source_dir, name) for name in names]
    missing = [path for path in paths if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError("input table(s) missing: " + ", ".join(missing))


# Spreadsheet headers of the delivered CSV files and the column names used
# here. Headers already in column-name form are accepted as they are.
AD_CSV_HEADERS = {
    "Data Source name": "data_source_name",
    "Date": "report_date",
    "Campaign Name": "campaign_name",
    "Campaign Effective Status": "campaign_effective_status",
    "Country Funnel": "country_funnel",
    "Amount Spent (INR)": "amount_spent_inr",
    "Impressions": "impressions",
    "Clicks (all)": "clicks_all",
    "Purchases": "purchases",
    "Purchases Conversion Value (INR)": "purchases_conversion_value_inr",
    "Reach": "reach",
}
SHOP_CSV_HEADERS = {
    "Data Source name": "data_source_name",
    "Date": "report_date",
    "Order ID": "order_id",
    "Sales Channel": "sales_channel",
    "Country Funnel": "country_funnel",
    "Total Sales (INR)": "total_sales_inr",
    "Returns (INR)": "returns_inr",
    "Orders": "orders",
}


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by their header rows. Only the first line of each
    file is read for that."""
    java, target, found = spark._jvm.java.io, spark._jvm.org.apache.hadoop.fs.Path(path), {}
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files = system.listFiles(target, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().startswith(("_", ".")):
            continue
        reader = java.BufferedReader(java.InputStreamReader(system.open(file), "UTF-8"))
        line = reader.readLine() or ""
        reader.close()
        found.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())), []).append(file.toString())
    return found


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, headers: dict, multi_line: bool, any_order: bool) -> DataFrame:
    """Header CSV files, every cell as text, found by the names in each file's own
    header. Known spreadsheet headers are renamed. ``export_file`` and ``loaded_at``
    come from folders named after them (``export_file=...``), or else are the name
    and the modification time of the file.

    Files of one header are scanned together. Other headers raise, unless ``any_order``
    says that columns may stand in another order in each file. A file that lacks an export column that
    reports use raises, and so does a row of another length than its header."""
    parts, by_header = [], _headers(spark, path)
    for header, files in by_header.items():
        names = [headers.get(x, x) for x in header]
        absent = [f.name for f in schema.fields if f.name not in (*LANDING_COLUMNS, *names, *OPTIONAL_COLUMNS)]
        if absent:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(absent)}")
        in_folders = [x for x in LANDING_COLUMNS if f"/{x}=" in files[0]]
        cells = [T.StructField(x, T.StringType()) for x in names] + [schema[x] for x in in_folders]
        scan = spark.read.schema(T.StructType(cells)).option("header", True).option("escape", '"').option("multiLine", multi_line)
        rows = scan.option("mode", "FAILFAST").option("basePath", path).csv(files)
        meta = {
            "export_file": F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1),
            "loaded_at": F.col("_metadata.file_modification_time"),
        }
        parts.append(rows.select(*[
            (F.col(f.name) if f.name in (*names, *in_folders) else meta.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]))
    if len(by_header) > 1 and not any_order:
        first, other = list(by_header.values())[:2]
        raise ValueError(f"{other[0]}: its header does not conform to that of {first[0]}")
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str, headers: dict, multi_line: bool, any_order: bool) -> DataFrame:
    if fmt == "csv":
        return _read_csv(spark, path, schema, headers, multi_line, any_order)
    df = spark.read.parquet(path)
    wanted = [f.name for f in schema.fields if f.name in df.columns]
    return df.select(*wanted)


def read_ad_export(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False, any_order: bool = False) -> DataFrame:
    """Scan an ad export (one Parquet table, or CSV files with spreadsheet
    or column-name headers). Large CSV files are read by several tasks, unless
    ``multi_line`` says that cells may hold line breaks. With ``any_order``, files may
    have their columns in different orders."""
    return _read(spark, path, AD_EXPORT_SCHEMA, fmt, AD_CSV_HEADERS, multi_line, any_order)


def read_shop_export(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = False, any_order: bool = False) -> DataFrame:
    """Scan a web-shop export, as :func:`read_ad_export` does an ad export."""
    return _read(spark, path, SHOP_EXPORT_SCHEMA, fmt, SHOP_CSV_HEADERS, multi_line, any_order)


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named Parquet input table from a folder of tables."""
    return spark.read.parquet(table_path(source_dir, name))


def ad_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``ad_export`` table of an input folder."""
    return read_ad_export(spark, table_path(source_dir, "ad_export"))


def shop_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``shop_export`` table of an input folder."""
    return read_shop_export(spark, table_path(source_dir, "shop_export"))
