"""KPIs after repairing known defects of the input, beside the reported ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike
from storepulse.operators.kpis import KPI_COLUMNS, period_kpis, ytd_lines
from storepulse.operators.quality import near_matches


def with_known_ids(lines: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """``lines`` with ids of ``column`` that ``known`` lacks replaced by the known id that differs only in case and outer blanks."""
    listed = known.select(column).where(F.col(column).isNotNull()).distinct()
    unknown = lines.select(column).where(F.col(column).isNotNull()).distinct().join(listed, column, "left_anti")
    repaired = near_matches(unknown, listed, column).where(F.col("near_match").isNotNull())
    return lines.join(repaired, column, "left").withColumn(column, F.coalesce("near_match", column)).drop("near_match")


def repaired_kpis(receipt_lines: DataFrame, products: DataFrame, stores: DataFrame, as_of: DateLike) -> DataFrame:
    """Each store's KPIs as reported and after repairs, nulls where a side has no row.

    Repairs: lines identical in every column count once; unknown store and product ids that match a known one after
    trimming and upper-casing are replaced by it; of catalog rows with one id only the cheapest counts.
    """
    reported = period_kpis(receipt_lines, products, as_of)
    lines = ytd_lines(receipt_lines, as_of).drop("sale_date").distinct()
    lines = with_known_ids(with_known_ids(lines, stores, "store_id"), products, "product_id")
    catalog = products.groupBy("product_id").agg(F.min("unit_price").alias("unit_price"))
    repaired = period_kpis(lines, catalog, as_of)
    reported = reported.select("period", "store_id", *[F.col(name).alias(f"reported_{name}") for name in KPI_COLUMNS])
    pairs = [name for kpi in KPI_COLUMNS for name in (f"reported_{kpi}", kpi)]
    return reported.join(repaired, ["period", "store_id"], "full").select("period", "store_id", *pairs)


REPAIRED_KPIS_SQL = """
WITH s AS (SELECT upper(trim(store_id)) AS k, min(store_id) AS near FROM stores GROUP BY 1),
q AS (SELECT upper(trim(product_id)) AS k, min(product_id) AS near FROM products GROUP BY 1),
l AS (
  SELECT d.sales_code, CAST(d.date AS DATE) AS day, d.quantity,
         CASE WHEN d.store_id IN (SELECT store_id FROM stores) THEN d.store_id ELSE coalesce(s.near, d.store_id) END AS store_id,
         CASE WHEN d.product_id IN (SELECT product_id FROM products) THEN d.product_id ELSE coalesce(q.near, d.product_id) END AS product_id
  FROM (SELECT DISTINCT * FROM receipt_lines) d
  LEFT JOIN s ON upper(trim(d.store_id)) = s.k LEFT JOIN q ON upper(trim(d.product_id)) = q.k
  WHERE d.store_id IS NOT NULL AND CAST(d.date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'),
c AS (SELECT product_id, min(unit_price) AS price FROM products GROUP BY 1),
t AS (SELECT 'ytd' AS period, * FROM l UNION ALL SELECT 'daily', * FROM l WHERE day = DATE '${as_of}'),
r AS (
  SELECT period, store_id, CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS revenue,
         count(DISTINCT t.product_id) AS distinct_products, count(DISTINCT sales_code) AS distinct_sales
  FROM t LEFT JOIN c ON t.product_id = c.product_id
  GROUP BY period, store_id HAVING count(c.product_id) > 0)
SELECT coalesce(k.period, r.period) AS period, coalesce(k.store_id, r.store_id) AS store_id,
       k.revenue AS reported_revenue, r.revenue, k.distinct_products AS reported_distinct_products, r.distinct_products,
       k.distinct_sales AS reported_distinct_sales, r.distinct_sales,
       k.avg_ticket AS reported_avg_ticket, CAST(r.revenue AS DOUBLE) / nullif(r.distinct_sales, 0) AS avg_ticket
FROM (${period_kpis}) k FULL JOIN r ON k.period = r.period AND k.store_id = r.store_id
"""
