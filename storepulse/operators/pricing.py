"""Pricing of sale lines against the product catalog.

A sale line is priced by every catalog row with an equal ``product_id``: an id
listed twice prices the line twice.  Instead of joining every copy (which
multiplies the fact rows), the catalog is first folded to one row per id with
the number of copies and the sum of their prices.  ``quantity * price_total``
then equals the sum of ``quantity * unit_price`` over the copies, nulls
skipped, and the join is many-to-one, so the fact side never grows.

The folded catalog has one row per product id.  The join is left to Spark's
planner: it broadcasts the catalog when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
beyond it; adaptive execution re-checks the choice with runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import day_of

REVENUE_TYPE = "decimal(38,2)"


def price_facts(products: DataFrame) -> DataFrame:
    """One row per catalog product id: ``copies`` and ``price_total``.

    ``price_total`` is the sum of the non-null prices of the copies, null when
    every copy lacks a price.
    """
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("unit_price").alias("price_total"),
        )
    )


def with_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join the folded catalog; unknown products get null copies."""
    return lines.join(price_facts(products), "product_id", "left")


def line_revenue() -> Column:
    """Revenue of a priced line over all its catalog copies (null if unknown)."""
    return F.col("quantity") * F.col("price_total")


def is_priced() -> Column:
    """True when the line's product is in the catalog."""
    return F.col("copies").isNotNull()


def priced_sale_lines(receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale line with product name, list price and line revenue.

    One row per pair of a line and a catalog row with an equal, non-null
    ``product_id``; a line with no such row appears once with null name and
    price and ``matched`` false.  Repeated lines and repeated catalog rows both
    multiply, as pricing does.
    """
    catalog = products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "unit_price", F.lit(True).alias("matched")
    )
    joined = receipt_lines.join(catalog, "product_id", "left")
    return joined.select(
        "sales_code",
        day_of("date").alias("sale_date"),
        "store_id",
        "product_id",
        "quantity",
        "product_name",
        "unit_price",
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
        (F.col("quantity") * F.col("unit_price")).alias("line_revenue"),
    )


PRICED_SALE_LINES_SQL = """
SELECT l.sales_code, CAST(l.date AS DATE) AS sale_date, l.store_id, l.product_id, l.quantity,
       p.product_name, p.unit_price, p.product_id IS NOT NULL AS matched,
       CAST(l.quantity * p.unit_price AS DECIMAL(29,2)) AS line_revenue
FROM receipt_lines l LEFT JOIN products p ON l.product_id = p.product_id
"""
