"""Access to the input tables.

The reporting jobs read seven tables, each stored as one Parquet dataset under a
common folder: ``stores``, ``products``, ``product_categories``, ``recipients``, ``targets``,
``receipt_lines`` and ``upload_files``.  Reading is lazy; Catalyst pushes the
filters and column selections of each query down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("stores", "products", "product_categories", "recipients", "targets", "receipt_lines", "upload_files")

# Columns of the sale-line table, in stored order.
LINE_COLUMNS = ("sales_code", "date", "store_id", "product_id", "quantity", "loaded_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name from ``tables_dir``."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
