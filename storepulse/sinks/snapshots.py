"""Dated snapshots: tables partitioned by report date.

A report date's output lives under its own ``report_date=YYYY-MM-DD`` folder
of the table.  Writing a date replaces that folder whole - every sub-partition
of the date, including ones the new data no longer has - and leaves the other
dates untouched, so a re-run of one report date never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from storepulse.functions.dates import DateLike, as_date


def date_partition(location: str, as_of: DateLike) -> str:
    return f"{location.rstrip('/')}/report_date={as_date(as_of).isoformat()}"


def write_dated(df: DataFrame, location: str, as_of: DateLike, partition_by: tuple[str, ...] = ()) -> StructType:
    """Replace the ``as_of`` partition of the table at ``location`` with ``df``.

    Returns the table schema (data columns, then partition columns) for reading back.
    """
    body = df.drop("report_date")
    writer = body.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(date_partition(location, as_of))
    fields = [f for f in body.schema.fields if f.name not in partition_by]
    fields += [f for name in partition_by for f in body.schema.fields if f.name == name]
    return StructType(fields + [StructField("report_date", DateType())])


def read_dated(spark, location: str, as_of: DateLike, schema: StructType, columns: tuple[str, ...]) -> DataFrame:
    """Read the table back for one report date, partition columns typed by ``schema``."""
    df = spark.read.schema(schema).option("basePath", location).parquet(date_partition(location, as_of))
    return df.select(*columns)


SALES_SNAPSHOT_COLUMNS = (
    "report_date", "store_id", "sales_code", "date_text", "product_name", "store_name", "quantity", "unit_price",
)
RANKING_SNAPSHOT_COLUMNS = ("report_date", "period", "store_id", "store_name", "revenue", "rank")


def sales_snapshot(detail: DataFrame, location: str, as_of: DateLike) -> DataFrame:
    """Write the year-to-date detail lines of ``as_of``, partitioned by report date and store."""
    schema = write_dated(detail, location, as_of, ("store_id",))
    return read_dated(detail.sparkSession, location, as_of, schema, SALES_SNAPSHOT_COLUMNS)


def ranking_snapshot(ranking: DataFrame, location: str, as_of: DateLike) -> DataFrame:
    """Write the store rankings of ``as_of``, partitioned by report date and period."""
    schema = write_dated(ranking, location, as_of, ("period",))
    return read_dated(ranking.sparkSession, location, as_of, schema, RANKING_SNAPSHOT_COLUMNS)


SALES_SNAPSHOT_SCHEMA = (
    "sales_code bigint, date_text string, product_name string, store_name string, quantity int, unit_price decimal(18,2), "
    "store_id string, report_date date"
)


def sales_snapshot_changes(spark: SparkSession, location: str, first: DateLike, second: DateLike) -> DataFrame:
    """Lines that occur a different number of times in the stored sales snapshots of two report dates of one year.

    Of the ``second`` snapshot only sales up to ``first`` count.  ``copies_first`` and ``copies_second`` tell how often a
    line occurs, nulls being equal; a changed line is one that went and one that came.
    """
    columns = [name for name in SALES_SNAPSHOT_COLUMNS if name != "report_date"]

    def counted(as_of: DateLike, here: int) -> DataFrame:
        rows = read_dated(spark, location, as_of, SALES_SNAPSHOT_SCHEMA, tuple(columns))
        return rows.withColumns({"copies_first": F.lit(1 - here), "copies_second": F.lit(here)})

    later = counted(second, 1).where(F.col("date_text") <= F.date_format(F.lit(as_date(first)), "yyyy/MM/dd"))
    copies = [F.sum(name).alias(name) for name in ("copies_first", "copies_second")]
    return counted(first, 0).unionByName(later).groupBy(*columns).agg(*copies).where("copies_first <> copies_second")


OUTBOX_COLUMNS = (
    "report_date", "audience", "store_id", "recipient", "sender", "subject", "html_body",
    "attachments", "missing_attachments",
)


def outbox_snapshot(outbox: DataFrame, location: str, as_of: DateLike) -> DataFrame:
    """Write one report date's messages into the outbox table and read them back."""
    schema = write_dated(outbox, location, as_of)
    return read_dated(outbox.sparkSession, location, as_of, schema, OUTBOX_COLUMNS)


SALES_SNAPSHOT_SQL = """
SELECT DATE '${as_of}' AS report_date, l.store_id, l.sales_code,
       strftime(CAST(l.date AS DATE), '%Y/%m/%d') AS date_text, p.product_name, s.store_name, l.quantity, p.unit_price
FROM receipt_lines l
JOIN products p ON l.product_id = p.product_id
JOIN stores s ON l.store_id = s.store_id
WHERE l.date IS NOT NULL AND CAST(l.date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'
"""

RANKING_SNAPSHOT_SQL = """
SELECT DATE '${as_of}' AS report_date, period, store_id, store_name, revenue, rank FROM (${store_ranking})
"""
