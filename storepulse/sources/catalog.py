"""Product catalog ingest.

Every catalog row is kept, repeats included, because pricing multiplies by
them; each row is marked with how many rows share its id and whether those
rows disagree on name or price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.workbook_table import read_workbook_rows


CATALOG_FIELDS = {"product_id": "string", "product_name": "string", "unit_price": "decimal(18,2)"}


def read_catalog_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The product catalog from a workbook with the headers Product ID, Product Name and Unit Price, repeats kept."""
    return read_workbook_rows(spark, path, CATALOG_FIELDS)


def typed_catalog(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
    )


def catalog_ingest(products: DataFrame) -> DataFrame:
    """Catalog rows with ``copies`` and ``conflicting`` per product id.

    ``conflicting`` is true when rows sharing the id differ in name or price,
    a null equal to a null.  The per-id facts are aggregated and joined back,
    so no group is ever gathered into one task.
    """
    typed = typed_catalog(products)
    variant = F.struct("product_name", "unit_price")
    facts = typed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(variant).alias("_lo"),
        F.max(variant).alias("_hi"),
    )
    facts = facts.select(
        "product_id",
        "copies",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )
    return typed.join(facts, "product_id", "left").select(
        "product_id", "product_name", "unit_price", "copies", "conflicting"
    )


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write the typed catalog table (replacing an earlier write)."""
    catalog.write.mode("overwrite").parquet(path)


CATALOG_INGEST_SQL = """
WITH f AS (
  SELECT product_id, count(*) AS copies,
         count(DISTINCT (coalesce(product_name, '<null>') || '|' || coalesce(CAST(unit_price AS VARCHAR), '<null>')
                         || '|' || CAST(product_name IS NULL AS VARCHAR) || CAST(unit_price IS NULL AS VARCHAR))) > 1
           AS conflicting
  FROM products GROUP BY product_id)
SELECT p.product_id, p.product_name, p.unit_price, f.copies, f.conflicting
FROM products p JOIN f ON p.product_id = f.product_id
"""
