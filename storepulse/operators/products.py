"""Product-level breakdowns: sales by store and product, top sellers, unpriced
sales and the revenue inflation caused by repeated catalog ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date
from storepulse.operators.kpis import tag_periods, ytd_lines
from storepulse.operators.pricing import REVENUE_TYPE, line_revenue, with_prices


def product_sales_by_store(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Year-to-date lines, units, revenue and sales per store and product.

    ``revenue`` is null for a product missing from the catalog; the number of
    rows of a store equals its year-to-date ``distinct_products``.
    """
    lines = ytd_lines(receipt_lines, as_of).where(F.col("product_id").isNotNull()).select(
        "store_id", "product_id", "sales_code", "quantity"
    )
    return (
        with_prices(lines, products)
        .groupBy("store_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).cast(REVENUE_TYPE).alias("revenue"),
            F.count_distinct("sales_code").alias("sales"),
        )
    )


def top_products_per_store(by_store: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Each store's ``k`` products with the highest year-to-date revenue.

    The window per store holds one row per product the store sold, so it is
    bounded by the catalog size.  Ties are broken by ``product_id``.
    """
    names = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    w = Window.partitionBy("store_id").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = (
        by_store.where(F.col("revenue").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )
    return ranked.join(names, "product_id", "left").select(
        "store_id", "rank", "product_id", "product_name", "units", "revenue"
    )


def unpriced_sales(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Per period, store and product: sales of catalog products with no usable price.

    A product qualifies when all of its catalog rows have a null or zero price.
    """
    facts = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("unit_price").isNotNull() & (F.col("unit_price") != 0)).alias("usable"),
            F.count_if(F.col("unit_price").isNull()).alias("null_copies"),
        )
        .where(F.col("usable") == 0)
        .select("product_id", (F.col("null_copies") > 0).alias("null_price"))
    )
    as_of = as_date(as_of)
    lines = ytd_lines(receipt_lines, as_of).select("sale_date", "store_id", "product_id", "quantity")
    tagged = tag_periods(lines.join(facts, "product_id"), as_of)
    return tagged.groupBy("period", "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.max("null_price").alias("null_price"),
    )


def duplicate_price_impact(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Revenue inflation per period and store from product ids listed several times.

    ``single_revenue`` prices each line once, by the cheapest catalog row of its
    product (a null price only when every row lacks one).
    """
    facts = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("unit_price").alias("price_total"),
            F.min("unit_price").alias("price_single"),
        )
    )
    as_of = as_date(as_of)
    lines = ytd_lines(receipt_lines, as_of).select(
        "sale_date", "store_id", "product_id", "quantity"
    )
    tagged = tag_periods(lines.join(facts, "product_id", "left"), as_of)
    agg = tagged.groupBy("period", "store_id").agg(
        F.count_if(F.col("copies").isNotNull()).alias("_priced"),
        F.sum(line_revenue()).alias("_revenue"),
        F.sum(F.col("quantity") * F.col("price_single")).alias("_single"),
        F.count_if(F.col("copies") > 1).alias("affected_lines"),
    )
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(REVENUE_TYPE)
    single = F.coalesce(F.col("_single"), F.lit(0)).cast(REVENUE_TYPE)
    return agg.where((F.col("_priced") > 0) & (F.col("affected_lines") > 0)).select(
        "period",
        "store_id",
        revenue.alias("revenue"),
        single.alias("single_revenue"),
        (revenue - single).cast(REVENUE_TYPE).alias("excess"),
        "affected_lines",
    )


YTD_LINES_SQL_FRAGMENT = """
SELECT CAST(date AS DATE) AS d, * EXCLUDE (date)
FROM receipt_lines
WHERE store_id IS NOT NULL AND date IS NOT NULL
  AND CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'
"""

PRODUCT_SALES_BY_STORE_SQL = """
WITH l AS (""" + YTD_LINES_SQL_FRAGMENT + """),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id)
SELECT l.store_id, l.product_id, count(*) AS lines, sum(l.quantity) AS units,
       CAST(sum(l.quantity * p.price) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT l.sales_code) AS sales
FROM l LEFT JOIN p ON l.product_id = p.product_id
WHERE l.product_id IS NOT NULL
GROUP BY l.store_id, l.product_id
"""

TOP_PRODUCTS_PER_STORE_SQL = """
WITH s AS (${product_sales_by_store}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
      FROM s WHERE revenue IS NOT NULL),
n AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id)
SELECT r.store_id, r.rank, r.product_id, n.product_name, r.units, r.revenue
FROM r LEFT JOIN n ON r.product_id = n.product_id
WHERE r.rank <= ${k}
"""

UNPRICED_SALES_SQL = """
WITH l AS (""" + YTD_LINES_SQL_FRAGMENT + """),
t AS (SELECT 'ytd' AS period, * FROM l UNION ALL SELECT 'daily', * FROM l WHERE d = DATE '${as_of}'),
f AS (SELECT product_id, bool_or(unit_price IS NULL) AS null_price FROM products
      GROUP BY product_id HAVING count(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price <> 0) = 0)
SELECT t.period, t.store_id, t.product_id, count(*) AS lines, sum(t.quantity) AS units,
       bool_or(f.null_price) AS null_price
FROM t JOIN f ON t.product_id = f.product_id
GROUP BY t.period, t.store_id, t.product_id
"""

DUPLICATE_PRICE_IMPACT_SQL = """
WITH l AS (""" + YTD_LINES_SQL_FRAGMENT + """),
t AS (SELECT 'ytd' AS period, * FROM l UNION ALL SELECT 'daily', * FROM l WHERE d = DATE '${as_of}'),
f AS (SELECT product_id, count(*) AS copies, sum(unit_price) AS price_total,
             min(unit_price) AS price_single FROM products GROUP BY product_id),
a AS (
  SELECT t.period, t.store_id,
         CAST(coalesce(sum(t.quantity * f.price_total), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum(t.quantity * f.price_single), 0) AS DECIMAL(38,2)) AS single_revenue,
         count(*) FILTER (WHERE f.copies > 1) AS affected_lines,
         count(f.copies) AS priced
  FROM t LEFT JOIN f ON t.product_id = f.product_id
  GROUP BY t.period, t.store_id)
SELECT period, store_id, revenue, single_revenue,
       CAST(revenue - single_revenue AS DECIMAL(38,2)) AS excess, affected_lines
FROM a WHERE priced > 0 AND affected_lines > 0
"""
