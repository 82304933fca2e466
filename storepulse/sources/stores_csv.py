"""The store list as a CSV file with a display header row (``Store ID,Store Name``)."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.headers import normalise_headers


def read_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a store CSV into typed rows ``store_id, store_name``.

    Fields may be quoted with ``"`` (inner quotes doubled) and may hold commas,
    quotes, line breaks and outer blanks, which are kept; an empty unquoted
    field is null and a quoted empty field is empty text.  Headers are lower-cased with spaces turned into ``_``;
    two headers that normalise alike are an error.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        # An empty unquoted field is null; a quoted empty field is the empty
        # text, so no real value may stand for null.
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .csv(path)
    )
    # Spark renames headers that differ only by case; check the header line as written.
    first = spark.read.text(path).first()
    written = next(csv.reader([first[0].lstrip("\ufeff")])) if first else raw.columns
    named = raw.toDF(*normalise_headers(written))
    return named.select(named["store_id"].cast("string"), named["store_name"].cast("string"))


def csv_field(value: str | None) -> str:
    """One CSV field: quoted when it holds a comma, quote, line break or outer blank."""
    if value is None:
        return ""
    if value == "" or any(ch in value for ch in ',"\r\n') or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


STORES_CSV_INGEST_SQL = "SELECT store_id, store_name FROM stores"
