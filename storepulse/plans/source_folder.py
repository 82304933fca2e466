"""Reports straight from a folder of source files, as an office keeps them.

The folder holds ``emails.xlsx`` (recipients), ``products.xlsx`` (the catalog), ``stores.csv`` (the store
list) and, under ``sales/``, the sales workbooks, in folders of any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike
from storepulse.operators.kpis import kpi_summary, period_kpis
from storepulse.sources.catalog import read_catalog_workbook
from storepulse.sources.recipients import read_recipients_workbook
from storepulse.sources.stores_csv import read_stores_csv
from storepulse.sources.workbooks import read_upload_folder, workbook_ingest

RECIPIENTS_FILE = "emails.xlsx"
PRODUCTS_FILE = "products.xlsx"
STORES_FILE = "stores.csv"
SALES_FOLDER = "sales"


def source_folder_report(spark: SparkSession, folder: str, as_of: DateLike) -> tuple[DataFrame, DataFrame]:
    """Every recipient's store and its KPIs for ``as_of``, and the sales workbooks that can't be read.

    One row per row of the recipient workbook, board and repeats included; KPIs are null for a recipient whose store
    has none.  An unreadable sales workbook gives no lines.  The other files must be readable.
    """
    base = folder.rstrip("/")
    lines, rejects = workbook_ingest(read_upload_folder(spark, f"{base}/{SALES_FOLDER}"))
    lines = lines.withColumn("date", F.col("date").cast("timestamp_ntz"))
    summary = kpi_summary(period_kpis(lines, read_catalog_workbook(spark, f"{base}/{PRODUCTS_FILE}"), as_of), require_both=False)
    stores = read_stores_csv(spark, f"{base}/{STORES_FILE}")
    report = read_recipients_workbook(spark, f"{base}/{RECIPIENTS_FILE}").join(stores, "store_id", "left").join(summary, "store_id", "left")
    figures = [name for name in summary.columns if name != "store_id"]
    return report.select("store_id", "manager", "email", "store_name", *figures), rejects
