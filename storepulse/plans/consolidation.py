"""Sales from both channels: lines from the tills and lines from uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, day_of
from storepulse.operators.kpis import period_kpis, tag_periods, ytd_lines
from storepulse.sources.sales import split_lines, write_sales_table

CONSOLIDATED_SCHEMA = "sales_code bigint, store_id string, product_id string, quantity int, loaded_at timestamp_ntz, channel string, sale_date date"
TILL, UPLOAD = "till", "upload"


def consolidate_sales(receipt_lines: DataFrame, upload_lines: DataFrame, location: str) -> DataFrame:
    """Replace the sales table at ``location`` with the lines of both channels, by sale date, and read it back.

    Every line is kept, repeats included; those without a store or date go to ``<location>_quarantine`` with a reason.
    """
    uploads = upload_lines.withColumns({"date": F.col("sale_date").cast("timestamp_ntz"), "loaded_at": F.lit(None).cast("timestamp_ntz")})
    parts = [(split_lines(receipt_lines), TILL), (split_lines(uploads), UPLOAD)]
    (kept, unusable), (more, also_unusable) = [[rows.withColumn("channel", F.lit(name)) for rows in pair] for pair, name in parts]
    base = location.rstrip("/")
    write_sales_table(kept.unionByName(more), base)
    unusable.unionByName(also_unusable).write.mode("overwrite").parquet(f"{base}_quarantine")
    return receipt_lines.sparkSession.read.schema(CONSOLIDATED_SCHEMA).parquet(base)


def consolidated_kpis(sales: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """The KPIs of each store and period over all channels, and how many of the lines were uploaded."""
    lines = sales.withColumn("date", F.col("sale_date").cast("timestamp_ntz")).drop("sale_date")
    uploaded = tag_periods(ytd_lines(lines.where(F.col("channel") == UPLOAD), as_of), as_of)
    uploaded = uploaded.groupBy("period", "store_id").agg(F.count("*").alias("upload_lines"))
    return period_kpis(lines, products, as_of).join(uploaded, ["period", "store_id"], "left").fillna(0, ["upload_lines"])


def store_day_completeness(receipt_lines: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Per store and day, how many lines came from the tills and how many from workbooks, and which channels reported."""
    till = receipt_lines.select("store_id", day_of("date").alias("sale_date"), F.lit(1).alias("till"), F.lit(0).alias("upload"))
    upload = upload_lines.select("store_id", "sale_date", F.lit(0).alias("till"), F.lit(1).alias("upload"))
    days = till.unionByName(upload).dropna(subset=["store_id", "sale_date"]).groupBy("store_id", "sale_date")
    channels = F.when(F.col("till_lines") == 0, "upload_only").when(F.col("upload_lines") == 0, "till_only").otherwise("both")
    return days.agg(F.sum("till").alias("till_lines"), F.sum("upload").alias("upload_lines")).withColumn("channels", channels)
