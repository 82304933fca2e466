"""What stores sell by merchandise category, and what they miss that others sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date
from storepulse.operators.kpis import tag_periods, ytd_lines
from storepulse.operators.pricing import REVENUE_TYPE, is_priced, line_revenue, with_prices


def product_mix_by_store(receipt_lines: DataFrame, products: DataFrame, categories: DataFrame, as_of: DateLike) -> DataFrame:
    """Revenue, units and distinct products per period, store and category.

    Products without a category form one group with a null category.  The
    categories of a store add up to its KPIs, and stores without any priced
    line in a period are left out, as there.  The lines are first summed per
    product, so the category is looked up once per store and product.
    """
    as_of = as_date(as_of)
    lines = ytd_lines(receipt_lines, as_of).where(F.col("product_id").isNotNull())
    tagged = tag_periods(with_prices(lines.select("sale_date", "store_id", "product_id", "quantity"), products), as_of)
    by_product = tagged.groupBy("period", "store_id", "product_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count_if(is_priced()).alias("priced"),
    )
    mix = (
        by_product.join(categories.select("product_id", "category"), "product_id", "left")
        .groupBy("period", "store_id", "category")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            F.count(F.lit(1)).alias("distinct_products"),
            F.sum("priced").alias("priced"),
        )
    )
    store = Window.partitionBy("period", "store_id")  # one row per category
    total = F.col("total").cast("double")
    return (
        mix.withColumns({"total": F.sum("revenue").over(store), "priced": F.sum("priced").over(store)})
        .where(F.col("priced") > 0)
        .select("period", "store_id", "category", "revenue", "units", "distinct_products",
                F.when(F.col("total") != 0, F.col("revenue").cast("double") / total).alias("revenue_share"))
    )


def assortment_gaps(by_store: DataFrame, products: DataFrame, stores: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Products that at least ``min_share`` of the selling stores sell, for each selling store that doesn't.

    ``by_store`` holds units per store and product.  A product counts as sold
    where its units are above 0.  Only listed stores and catalog products count.
    """
    sold = (
        by_store.where(F.col("units") > 0)
        .join(stores.select("store_id"), "store_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
        .select("store_id", "product_id", "units")
    )
    selling = sorted(row["store_id"] for row in sold.select("store_id").distinct().collect())  # at most the store list
    everyone = F.array(*map(F.lit, selling)).cast("array<string>")
    return (
        sold.groupBy("product_id")
        .agg(F.collect_set("store_id").alias("sellers"), F.sum("units").alias("chain_units"))
        .withColumn("selling_stores", F.size("sellers").cast("bigint"))
        .withColumn("share", F.col("selling_stores") / F.lit(float(max(len(selling), 1))))
        .where(F.col("share") >= min_share)
        .select(F.explode(F.array_except(everyone, "sellers")).alias("store_id"), "product_id", "selling_stores", "share", "chain_units")
    )


PRODUCT_MIX_BY_STORE_SQL = """
WITH l AS (
  SELECT CAST(date AS DATE) AS d, store_id, product_id, quantity FROM receipt_lines
  WHERE store_id IS NOT NULL AND CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'),
t AS (SELECT 'ytd' AS period, * FROM l UNION ALL SELECT 'daily', * FROM l WHERE d = DATE '${as_of}'),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id),
m AS (
  SELECT t.period, t.store_id, c.category,
         CAST(coalesce(sum(t.quantity * p.price), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum(t.quantity), 0) AS BIGINT) AS units, count(DISTINCT t.product_id) AS distinct_products
  FROM t LEFT JOIN p ON t.product_id = p.product_id LEFT JOIN product_categories c ON t.product_id = c.product_id
  WHERE t.product_id IS NOT NULL GROUP BY t.period, t.store_id, c.category)
SELECT m.*, CASE WHEN k.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(k.revenue AS DOUBLE) END AS revenue_share
FROM m JOIN (${period_kpis}) k ON m.period = k.period AND m.store_id = k.store_id
"""

ASSORTMENT_GAPS_SQL = """
WITH s AS (
  SELECT store_id, product_id, units FROM (${product_sales_by_store})
  WHERE units > 0 AND store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT DISTINCT store_id FROM s),
g AS (
  SELECT product_id, count(*) AS selling_stores, count(*) / CAST((SELECT count(*) FROM n) AS DOUBLE) AS share,
         CAST(sum(units) AS BIGINT) AS chain_units
  FROM s GROUP BY product_id)
SELECT n.store_id, g.product_id, g.selling_stores, g.share, g.chain_units
FROM g, n WHERE g.share >= ${min_share}
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.store_id = n.store_id AND s.product_id = g.product_id)
"""
