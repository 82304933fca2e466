"""Sale-line slices as every report sees them.

A line's day is the calendar date of its ``date``; its time of day is dropped.
The period filters are ranges on the raw timestamp after Catalyst's rewrite,
so they reach the Parquet scan as pushed filters and row-group statistics skip
data outside the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, day_between, day_of, timestamp_lit, year_start

SALES_COLUMNS = ("sales_code", "sale_date", "store_id", "product_id", "quantity", "loaded_at")


def dated_lines(receipt_lines: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Lines whose calendar day lies in [start, end], with ``sale_date``."""
    return receipt_lines.where(day_between("date", start, end)).select(
        "sales_code",
        day_of("date").alias("sale_date"),
        "store_id",
        "product_id",
        "quantity",
        "loaded_at",
    )


def daily_sales(receipt_lines: DataFrame, as_of: DateLike) -> DataFrame:
    """The lines of the report day, repeats kept."""
    return dated_lines(receipt_lines, as_of, as_of)


def ytd_sales(receipt_lines: DataFrame, as_of: DateLike) -> DataFrame:
    """The lines from 1 January of ``as_of``'s year through ``as_of``."""
    return dated_lines(receipt_lines, year_start(as_of), as_of)


DAILY_SALES_SQL = """
SELECT sales_code, CAST(date AS DATE) AS sale_date, store_id, product_id, quantity, loaded_at
FROM receipt_lines WHERE CAST(date AS DATE) = DATE '${as_of}'
"""

YTD_SALES_SQL = """
SELECT sales_code, CAST(date AS DATE) AS sale_date, store_id, product_id, quantity, loaded_at
FROM receipt_lines
WHERE CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'
"""


# --- typed sales table ---------------------------------------------------------

QUARANTINE_COLUMNS = ("sales_code", "date", "store_id", "product_id", "quantity", "loaded_at", "reason")


def split_lines(receipt_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into kept typed rows and quarantined rows with a reason.

    A line is quarantined when its date or store is missing - no report can
    use it; every other line is kept as stored, repeats included.
    """
    usable = F.col("date").isNotNull() & F.col("store_id").isNotNull()
    kept = receipt_lines.where(usable).select(
        F.col("sales_code").cast("bigint").alias("sales_code"),
        day_of("date").alias("sale_date"),
        F.col("store_id").cast("string").alias("store_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    quarantined = receipt_lines.where(~usable).select(
        "sales_code", "date", "store_id", "product_id", "quantity", "loaded_at",
        F.when(F.col("date").isNull(), "null_date").otherwise("null_store").alias("reason"),
    )
    return kept, quarantined


SALES_TABLE_SCHEMA = (
    "sales_code bigint, store_id string, product_id string, quantity int, loaded_at timestamp_ntz, sale_date date"
)


def write_sales_table(kept: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write kept lines partitioned by ``sale_date``.

    Range partitioning on (sale_date, store_id, sales_code) keeps each task to a
    few dates (few files per date) while splitting a busy date over many tasks;
    adaptive execution merges the ranges of a small load into fewer tasks.
    """
    (
        kept.repartitionByRange("sale_date", "store_id", "sales_code")
        .write.mode(mode)
        .partitionBy("sale_date")
        .parquet(path)
    )


def read_sales_table(spark, path: str) -> DataFrame:
    return spark.read.schema(SALES_TABLE_SCHEMA).parquet(path).select(*SALES_COLUMNS)


def sales_lines_ingest(receipt_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw lines into the typed sales table (replacing it) and the quarantine.

    Returns the kept rows read back from the table.
    """
    kept, quarantined = split_lines(receipt_lines)
    write_sales_table(kept, table_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return read_sales_table(receipt_lines.sparkSession, table_path)


def _loads_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_loads"


def last_watermark(spark, table_path: str):
    """The ``until`` of the latest completed load, or None before the first."""
    from pyspark.errors import AnalysisException

    try:
        row = spark.read.parquet(_loads_path(table_path)).agg(F.max("until").alias("u")).first()
    except AnalysisException:
        return None
    return row["u"] if row else None


def _load_folder(path: str, since: dt.datetime | None) -> str:
    """The folder of the load that follows the one up to ``since``."""
    return f"{path.rstrip('/')}/load={f'{since:%Y%m%dT%H%M%S%f}' if since else 'first'}"


def incremental_sales_load(receipt_lines: DataFrame, table_path: str, quarantine_path: str, until) -> DataFrame:
    """Append lines loaded after the last run's watermark and at or before ``until``.

    Each load has its own folder, by sale date, and unusable lines one in the quarantine.  The
    watermark is recorded after the data.  The load after one that stopped before that starts where it
    did and replaces its folders; repeating a complete load adds nothing.  Returns the lines of all complete loads.
    """
    spark = receipt_lines.sparkSession
    previous = last_watermark(spark, table_path)
    if previous is None or until > previous:
        window = F.col("loaded_at") <= timestamp_lit(until)
        if previous is not None:
            window = window & (F.col("loaded_at") > timestamp_lit(previous))
        kept, quarantined = split_lines(receipt_lines.where(window))
        write_sales_table(kept, _load_folder(table_path, previous))
        quarantined.write.mode("overwrite").parquet(_load_folder(quarantine_path, previous))
        spark.createDataFrame([(until,)], "until timestamp_ntz").write.mode("append").parquet(_loads_path(table_path))
    loads = sorted(row["until"] for row in spark.read.parquet(_loads_path(table_path)).distinct().collect())  # one row per load
    folders = [_load_folder(table_path, since) for since in (None, *loads[:-1])]
    return spark.read.schema(SALES_TABLE_SCHEMA).option("basePath", table_path).parquet(*folders).select(*SALES_COLUMNS)


SALES_LINES_INGEST_SQL = """
SELECT sales_code, CAST(date AS DATE) AS sale_date, store_id, product_id, quantity, loaded_at
FROM receipt_lines WHERE date IS NOT NULL AND store_id IS NOT NULL
"""
