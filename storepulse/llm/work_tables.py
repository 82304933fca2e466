"""Intermediate tables on shared storage, which cut lineage and survive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import work_dir

BROADCAST_ROWS = 1_000_000  # short rows that may be sent to every task
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def few(rows: DataFrame) -> DataFrame:
    """Short rows to join with texts: sent to the texts while they are few, else both sides are shuffled."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared work folder and read it back.

    Spark deletes the shuffle files behind it once it is written, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def free(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once no later step reads it."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table._stored_at)
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
