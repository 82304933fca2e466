"""Sales (tickets) and their totals.

A sale is a non-null ``sales_code`` together with its store and calendar day;
its ticket is the sum of its priced lines.  The grouping key has very high
cardinality, so the aggregate spreads evenly over tasks whatever the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, day_of
from storepulse.operators.kpis import ytd_lines
from storepulse.operators.pricing import REVENUE_TYPE, is_priced, line_revenue, with_prices


def sale_tickets(receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sale: number of lines, units, ticket revenue and unpriced lines."""
    lines = receipt_lines.where(
        F.col("sales_code").isNotNull() & F.col("store_id").isNotNull() & F.col("date").isNotNull()
    ).select("sales_code", "store_id", day_of("date").alias("sale_date"), "product_id", "quantity")
    return ticket_totals(with_prices(lines, products))


def ticket_totals(priced: DataFrame) -> DataFrame:
    return priced.groupBy("sales_code", "store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(REVENUE_TYPE).alias("ticket_revenue"),
        F.count_if(~is_priced()).alias("unpriced_lines"),
    )


def ytd_tickets(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """The sale tickets whose day lies in the year-to-date window of ``as_of``."""
    lines = ytd_lines(receipt_lines, as_of).where(F.col("sales_code").isNotNull()).select(
        "sales_code", "store_id", "sale_date", "product_id", "quantity"
    )
    return ticket_totals(with_prices(lines, products))


SALE_TICKETS_SQL = """
SELECT l.sales_code, l.store_id, CAST(l.date AS DATE) AS sale_date, count(*) AS lines,
       sum(l.quantity) AS units,
       CAST(coalesce(sum(l.quantity * p.unit_price), 0) AS DECIMAL(38,2)) AS ticket_revenue,
       count(*) FILTER (WHERE p.product_id IS NULL) AS unpriced_lines
FROM receipt_lines l
LEFT JOIN (SELECT product_id, sum(unit_price) AS unit_price FROM products GROUP BY product_id) p
  ON l.product_id = p.product_id
WHERE l.sales_code IS NOT NULL AND l.store_id IS NOT NULL AND l.date IS NOT NULL
GROUP BY l.sales_code, l.store_id, CAST(l.date AS DATE)
"""


def basket_size_profile(receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and calendar month: sales, and lines, units and revenue per sale.

    Built on the sale tickets, so a sale counts once however many lines it
    has; it explains moves of the average ticket (more items per sale, or
    dearer ones).
    """
    tickets = sale_tickets(receipt_lines, products).withColumn("month", F.trunc("sale_date", "month"))
    return tickets.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("lines").alias("avg_lines"),
        F.avg("units").alias("avg_units"),
        F.avg(F.col("ticket_revenue").cast("double")).alias("avg_ticket"),
        F.max("lines").alias("max_lines"),
    )


BASKET_SIZE_PROFILE_SQL = """
WITH t AS (${sale_tickets})
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales,
       avg(lines) AS avg_lines, avg(units) AS avg_units, avg(CAST(ticket_revenue AS DOUBLE)) AS avg_ticket,
       max(lines) AS max_lines
FROM t GROUP BY 1, 2
"""
