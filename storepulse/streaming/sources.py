"""Streaming sources of sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = (
    "sales_code bigint, date timestamp_ntz, store_id string, product_id string, quantity int, "
    "loaded_at timestamp_ntz"
)


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Sale lines from Parquet files arriving in ``source_dir`` (oldest file first)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
