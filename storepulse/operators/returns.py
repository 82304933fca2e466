"""Returned units and their value per store and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date
from storepulse.operators.kpis import tag_periods, ytd_lines
from storepulse.operators.pricing import REVENUE_TYPE, line_revenue, with_prices


def returns_by_store(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Per period and store with a return line: lines, units and value returned.

    ``return_share`` is the returned value over the revenue of the period's
    lines with positive quantity; null when that revenue is 0.
    """
    as_of = as_date(as_of)
    lines = ytd_lines(receipt_lines, as_of).select("sale_date", "store_id", "product_id", "quantity")
    tagged = tag_periods(with_prices(lines, products), as_of)
    is_return = F.col("quantity") < 0
    agg = tagged.groupBy("period", "store_id").agg(
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, F.col("quantity"))).alias("_units"),
        F.sum(F.when(is_return, line_revenue())).alias("_value"),
        F.sum(F.when(F.col("quantity") > 0, line_revenue())).alias("_sold"),
    )
    value = (-F.coalesce(F.col("_value"), F.lit(0))).cast(REVENUE_TYPE)
    sold = F.coalesce(F.col("_sold"), F.lit(0))
    return agg.where(F.col("return_lines") > 0).select(
        "period",
        "store_id",
        "return_lines",
        (-F.col("_units")).cast("bigint").alias("units_returned"),
        value.alias("value_returned"),
        F.when(sold != 0, value.cast("double") / sold.cast("double")).alias("return_share"),
    )


def product_return_rates(receipt_lines: DataFrame, as_of: DateLike) -> DataFrame:
    """Units sold and returned per store and product in the year to date, and their ratio.

    ``return_rate`` is null when nothing was sold, and exceeds 1 when more came
    back than was sold this year.  Products need not be in the catalog.
    """
    quantity = F.col("quantity")
    lines = ytd_lines(receipt_lines, as_of).where(F.col("product_id").isNotNull() & (quantity != 0))
    units = lines.groupBy("store_id", "product_id").agg(
        F.sum(F.greatest(quantity, F.lit(0))).alias("sold_units"),
        F.sum(F.greatest(-quantity, F.lit(0))).alias("returned_units"),
    )
    return units.withColumn("return_rate", F.try_divide(F.col("returned_units").cast("double"), F.col("sold_units")))


RETURNS_BY_STORE_SQL = """
WITH l AS (
  SELECT CAST(date AS DATE) AS d, store_id, product_id, quantity FROM receipt_lines
  WHERE store_id IS NOT NULL AND date IS NOT NULL
    AND CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'),
t AS (SELECT 'ytd' AS period, * FROM l UNION ALL SELECT 'daily', * FROM l WHERE d = DATE '${as_of}'),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id),
a AS (
  SELECT t.period, t.store_id, count(*) FILTER (WHERE t.quantity < 0) AS return_lines,
         sum(t.quantity) FILTER (WHERE t.quantity < 0) AS units,
         coalesce(sum(t.quantity * p.price) FILTER (WHERE t.quantity < 0), 0) AS value,
         coalesce(sum(t.quantity * p.price) FILTER (WHERE t.quantity > 0), 0) AS sold
  FROM t LEFT JOIN p ON t.product_id = p.product_id GROUP BY t.period, t.store_id)
SELECT period, store_id, return_lines, CAST(-units AS BIGINT) AS units_returned,
       CAST(-value AS DECIMAL(38,2)) AS value_returned,
       CASE WHEN sold <> 0 THEN CAST(-value AS DOUBLE) / CAST(sold AS DOUBLE) END AS return_share
FROM a WHERE return_lines > 0
"""

PRODUCT_RETURN_RATES_SQL = """
SELECT store_id, product_id, CAST(sold AS BIGINT) AS sold_units, CAST(returned AS BIGINT) AS returned_units,
       CASE WHEN sold > 0 THEN CAST(returned AS DOUBLE) / sold END AS return_rate
FROM (
  SELECT store_id, product_id, coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS sold,
         coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS returned
  FROM receipt_lines
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity <> 0
    AND CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'
  GROUP BY store_id, product_id)
"""
