"""Continuous ingest of sale lines into the typed sales table and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storepulse.sources.sales import read_sales_table, split_lines


def start_sales_ingest(
    lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two sinks of the ingest: kept lines by sale date, and the quarantine.

    Each sink is Spark's file sink with its own checkpoint, so both are
    exactly-once and restart where they stopped.
    """
    kept, quarantined = split_lines(lines)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    kept_query = (
        kept.writeStream.format("parquet")
        .partitionBy("sale_date")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/kept")
        .trigger(**trigger)
        .start(table_path)
    )
    quarantine_query = (
        quarantined.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    return kept_query, quarantine_query


def run_sales_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str) -> DataFrame:
    """Process every line available now, then return the sales table."""
    for query in start_sales_ingest(lines, table_path, quarantine_path, checkpoint_dir):
        query.awaitTermination()
    return read_sales_table(lines.sparkSession, table_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path)
