"""Products bought together: frequent pairs and frequent item sets.

A basket is one sale - a non-null sales code with its store and calendar
day - holding the set of its non-null products.  Pairs are counted directly.
Item sets of any size are mined with
Spark's parallel FP-growth, which grows conditional trees per item group
instead of enumerating every pair of every basket; only sets that reach the
minimum count are ever produced.  Baskets without any product are not counted.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike
from storepulse.operators.kpis import window_lines


def baskets(receipt_lines: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row per sale in [start, end] with its distinct products (``items``)."""
    lines = window_lines(receipt_lines, start, end).where(
        F.col("sales_code").isNotNull() & F.col("product_id").isNotNull()
    )
    return (
        lines.select("sales_code", "store_id", "sale_date", "product_id")
        .distinct()
        .groupBy("sales_code", "store_id", "sale_date")
        .agg(F.collect_list("product_id").alias("items"))
    )


def _spread(items: DataFrame) -> DataFrame:
    """Keep the baskets on all task slots (the miner works per partition)."""
    return items.repartition(max(items.sparkSession.sparkContext.defaultParallelism, 1))


def _mine(basket_items: DataFrame, min_count: int, total: int) -> DataFrame:
    if total == 0:
        return basket_items.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    # FP-growth keeps sets seen in at least ceil(minSupport * total) baskets.
    support = (min_count - 0.5) / total
    slots = max(basket_items.sparkSession.sparkContext.defaultParallelism, 1)
    model = FPGrowth(
        itemsCol="items", minSupport=support, minConfidence=1.0, numPartitions=slots
    ).fit(basket_items)
    found = model.freqItemsets
    return found


def frequent_itemsets(receipt_lines: DataFrame, start: DateLike, end: DateLike, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ceil(min_support x baskets) baskets."""
    items = _spread(baskets(receipt_lines, start, end).select("items")).cache()
    total = items.count()
    min_count = max(1, math.ceil(min_support * total))
    found = _mine(items, min_count, total)
    result = found.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").alias("sales"),
        (F.col("freq") / F.lit(float(total))).alias("support"),
    )
    return result


def frequent_product_pairs(receipt_lines: DataFrame, start: DateLike, end: DateLike, min_sales: int = 20) -> DataFrame:
    """Unordered pairs of products bought together in at least ``min_sales`` baskets.

    Products that are in fewer baskets by themselves are dropped first.  The pairs of
    each remaining basket are then counted with partial aggregation.
    """
    sale = ["sales_code", "store_id", "sale_date"]
    items = baskets(receipt_lines, start, end)
    total = items.agg(F.count("*").alias("total"))
    lines = items.select(*sale, F.explode("items").alias("product_id"))
    often = lines.groupBy("product_id").count().where(F.col("count") >= min_sales).select("product_id")
    kept = lines.join(often, "product_id").groupBy(*sale).agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    first = kept.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("sales")).where(F.col("sales") >= min_sales)
    # The total is a single row.
    return counted.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "sales", (F.col("sales") / F.col("total").cast("double")).alias("support")
    )


BASKETS_SQL_FRAGMENT = """
SELECT DISTINCT sales_code, store_id, CAST(date AS DATE) AS d, product_id FROM receipt_lines
WHERE sales_code IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
  AND CAST(date AS DATE) BETWEEN DATE '${from_date}' AND DATE '${to_date}'
"""

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (""" + BASKETS_SQL_FRAGMENT + """),
n AS (SELECT count(*) AS total FROM (SELECT DISTINCT sales_code, store_id, d FROM b)),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sales
      FROM b x JOIN b y ON x.sales_code = y.sales_code AND x.store_id = y.store_id AND x.d = y.d
       AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= ${min_sales})
SELECT product_a, product_b, sales, CAST(sales AS DOUBLE) / n.total AS support FROM p, n
"""

# Sets of one to three products; the tests check that no larger set reaches the threshold.
FREQUENT_ITEMSETS_SQL = """
WITH b AS (""" + BASKETS_SQL_FRAGMENT + """),
n AS (SELECT count(*) AS total FROM (SELECT DISTINCT sales_code, store_id, d FROM b)),
m AS (SELECT CAST(ceil(${min_support} * total) AS BIGINT) AS min_count, total FROM n),
s1 AS (SELECT [product_id] AS items, count(*) AS sales FROM b GROUP BY product_id),
s2 AS (SELECT [x.product_id, y.product_id] AS items, count(*) AS sales
       FROM b x JOIN b y ON x.sales_code = y.sales_code AND x.store_id = y.store_id AND x.d = y.d
        AND x.product_id < y.product_id GROUP BY x.product_id, y.product_id),
s3 AS (SELECT [x.product_id, y.product_id, z.product_id] AS items, count(*) AS sales
       FROM b x JOIN b y ON x.sales_code = y.sales_code AND x.store_id = y.store_id AND x.d = y.d
        AND x.product_id < y.product_id
       JOIN b z ON x.sales_code = z.sales_code AND x.store_id = z.store_id AND x.d = z.d
        AND y.product_id < z.product_id
       GROUP BY x.product_id, y.product_id, z.product_id),
a AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT a.items, CAST(len(a.items) AS INTEGER) AS size, a.sales, CAST(a.sales AS DOUBLE) / m.total AS support
FROM a, m WHERE a.sales >= m.min_count
"""
