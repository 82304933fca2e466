"""Store KPIs for a report day and the year to date.

Three KPIs describe a store over a period: revenue, product diversity (distinct
products sold) and average ticket (revenue per distinct sale).  The report
day's lines are a subset of the year-to-date lines, so one scan and one
aggregate serve both periods: each line of the report day is emitted once more
with the period label ``daily`` (a fraction of a percent of the year's lines),
and a single ``groupBy(period, store_id)`` computes every KPI.  Spark turns the
two exact distinct counts into an ``Expand`` followed by a partial aggregate,
so a store holding a large share of all lines is still spread over many tasks
before the final per-store merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date, date_lit, day_between, day_of, year_start
from storepulse.operators.pricing import REVENUE_TYPE, is_priced, line_revenue, with_prices

PERIODS = ("daily", "ytd")
KPIS = ("revenue", "distinct_products", "avg_ticket")
KPI_COLUMNS = ("revenue", "distinct_products", "distinct_sales", "avg_ticket")


def window_lines(receipt_lines: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Lines with a store whose calendar day lies in [start, end], with ``sale_date``."""
    return receipt_lines.where(
        F.col("store_id").isNotNull() & day_between("date", start, end)
    ).withColumn("sale_date", day_of("date"))


def ytd_lines(receipt_lines: DataFrame, as_of: DateLike) -> DataFrame:
    """Lines of the year-to-date window of ``as_of`` (1 January through as_of)."""
    return window_lines(receipt_lines, year_start(as_of), as_of)


def tag_periods(lines: DataFrame, as_of: DateLike) -> DataFrame:
    """Add ``period``: every line is ``ytd``; lines of ``as_of`` also ``daily``."""
    labels = F.when(
        F.col("sale_date") == date_lit(as_of), F.array(F.lit("daily"), F.lit("ytd"))
    ).otherwise(F.array(F.lit("ytd")))
    return lines.withColumn("period", F.explode(labels))


def avg_ticket(revenue: Column, sales: Column) -> Column:
    """Revenue per sale as a double; null when there is no sale."""
    return F.try_divide(revenue.cast("double"), sales)


def kpi_aggregate(priced_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate priced lines into the KPI columns per ``keys``.

    Input needs ``product_id``, ``sales_code``, ``quantity`` and the pricing
    columns of :func:`with_prices`.  A group is kept only when it has at least
    one line whose product is in the catalog.
    """
    agg = priced_lines.groupBy(*keys).agg(
        F.sum(line_revenue()).alias("_revenue"),
        F.count_if(is_priced()).alias("_priced"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("sales_code").alias("distinct_sales"),
    )
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(REVENUE_TYPE)
    return agg.where(F.col("_priced") > 0).select(
        *keys,
        revenue.alias("revenue"),
        "distinct_products",
        "distinct_sales",
        avg_ticket(revenue, F.col("distinct_sales")).alias("avg_ticket"),
    )


def period_kpis(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Revenue, distinct products, distinct sales and average ticket per store.

    One row per period (``daily``, ``ytd``) and ``store_id`` with at least one
    line whose product is in the catalog.  Every line counts: repeats, returns
    and late arrivals included; lines without a store or date are ignored.
    """
    as_of = as_date(as_of)
    lines = ytd_lines(receipt_lines, as_of).select(
        "sales_code", "sale_date", "store_id", "product_id", "quantity"
    )
    priced = tag_periods(with_prices(lines, products), as_of)
    return kpi_aggregate(priced, ["period", "store_id"])


def kpi_summary(kpis: DataFrame, require_both: bool = True, keys: Sequence[str] = ("store_id",)) -> DataFrame:
    """One wide row per store: the daily and ytd KPIs side by side.

    With ``require_both`` only stores that have both a daily and a ytd row are
    kept (a store that did not sell on the report day drops out); otherwise
    every store with any row is kept and the missing period is null.  ``keys``
    names the row identity (a report date column may precede the store).
    """
    cols = []
    for period in PERIODS:
        is_p = F.col("period") == F.lit(period)
        for kpi in KPIS:
            cols.append(F.max(F.when(is_p, F.col(kpi))).alias(f"{kpi}_{period}"))
        cols.append(F.max(is_p).alias(f"_has_{period}"))
    wide = kpis.groupBy(*keys).agg(*cols)
    if require_both:
        wide = wide.where(F.col("_has_daily") & F.col("_has_ytd"))
    return wide.select(
        *keys, *[f"{kpi}_{period}" for period in PERIODS for kpi in KPIS]
    )


def chain_kpis(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """The KPIs of the whole chain, per period.

    All lines with a store id count together, unknown stores included; a sale
    code used by two stores counts once.  ``stores`` is the number of
    per-store KPI rows of the period - the stores with a priced line - counted
    in the same aggregate.
    """
    as_of = as_date(as_of)
    lines = ytd_lines(receipt_lines, as_of).select(
        "sales_code", "sale_date", "store_id", "product_id", "quantity"
    )
    priced = tag_periods(with_prices(lines, products), as_of)
    agg = priced.groupBy("period").agg(
        F.sum(line_revenue()).alias("_revenue"),
        F.count_if(is_priced()).alias("_priced"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("sales_code").alias("distinct_sales"),
        F.count_distinct(F.when(is_priced(), F.col("store_id"))).alias("stores"),
    )
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast(REVENUE_TYPE)
    return agg.where(F.col("_priced") > 0).select(
        "period",
        revenue.alias("revenue"),
        "distinct_products",
        "distinct_sales",
        avg_ticket(revenue, F.col("distinct_sales")).alias("avg_ticket"),
        "stores",
    )


def monthly_store_kpis(receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The KPIs per store and calendar month over the whole history."""
    lines = receipt_lines.where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull()
    ).select(
        "sales_code", "store_id", "product_id", "quantity",
        F.trunc(day_of("date"), "month").alias("month"),
    )
    return kpi_aggregate(with_prices(lines, products), ["store_id", "month"])


# Reference statements of the results above, for an embedded SQL engine.
PERIOD_KPIS_SQL = """
WITH lines AS (
  SELECT CAST(date AS DATE) AS d, store_id, product_id, sales_code, quantity
  FROM receipt_lines
  WHERE store_id IS NOT NULL AND date IS NOT NULL
    AND CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'),
tagged AS (
  SELECT 'ytd' AS period, * FROM lines
  UNION ALL SELECT 'daily' AS period, * FROM lines WHERE d = DATE '${as_of}'),
priced AS (
  SELECT t.period, t.store_id, t.product_id, t.sales_code, t.quantity * p.unit_price AS rev,
         p.product_id IS NOT NULL AS matched
  FROM tagged t LEFT JOIN products p ON t.product_id = p.product_id),
agg AS (
  SELECT period, store_id, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue,
         count(DISTINCT product_id) AS distinct_products,
         count(DISTINCT sales_code) AS distinct_sales
  FROM priced GROUP BY period, store_id HAVING bool_or(matched))
SELECT period, store_id, revenue, distinct_products, distinct_sales,
       CAST(revenue AS DOUBLE) / nullif(distinct_sales, 0) AS avg_ticket
FROM agg
"""

KPI_SUMMARY_SQL = """
WITH k AS (${period_kpis})
SELECT d.store_id,
       d.revenue AS revenue_daily, d.distinct_products AS distinct_products_daily,
       d.avg_ticket AS avg_ticket_daily,
       y.revenue AS revenue_ytd, y.distinct_products AS distinct_products_ytd,
       y.avg_ticket AS avg_ticket_ytd
FROM (SELECT * FROM k WHERE period = 'daily') d
JOIN (SELECT * FROM k WHERE period = 'ytd') y ON d.store_id = y.store_id
"""

KPI_SUMMARY_ALL_SQL = """
WITH k AS (${period_kpis})
SELECT coalesce(d.store_id, y.store_id) AS store_id,
       d.revenue AS revenue_daily, d.distinct_products AS distinct_products_daily,
       d.avg_ticket AS avg_ticket_daily,
       y.revenue AS revenue_ytd, y.distinct_products AS distinct_products_ytd,
       y.avg_ticket AS avg_ticket_ytd
FROM (SELECT * FROM k WHERE period = 'daily') d
FULL OUTER JOIN (SELECT * FROM k WHERE period = 'ytd') y ON d.store_id = y.store_id
"""

CHAIN_KPIS_SQL = """
WITH lines AS (
  SELECT CAST(date AS DATE) AS d, store_id, product_id, sales_code, quantity
  FROM receipt_lines
  WHERE store_id IS NOT NULL AND date IS NOT NULL
    AND CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'),
tagged AS (
  SELECT 'ytd' AS period, * FROM lines
  UNION ALL SELECT 'daily' AS period, * FROM lines WHERE d = DATE '${as_of}'),
priced AS (
  SELECT t.period, t.store_id, t.product_id, t.sales_code, t.quantity * p.unit_price AS rev,
         p.product_id IS NOT NULL AS matched
  FROM tagged t LEFT JOIN products p ON t.product_id = p.product_id),
stores AS (
  SELECT period, count(*) AS stores FROM (
    SELECT period, store_id FROM priced GROUP BY period, store_id HAVING bool_or(matched))
  GROUP BY period),
agg AS (
  SELECT period, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue,
         count(DISTINCT product_id) AS distinct_products,
         count(DISTINCT sales_code) AS distinct_sales
  FROM priced GROUP BY period HAVING bool_or(matched))
SELECT a.period, a.revenue, a.distinct_products, a.distinct_sales,
       CAST(a.revenue AS DOUBLE) / nullif(a.distinct_sales, 0) AS avg_ticket,
       coalesce(s.stores, 0) AS stores
FROM agg a LEFT JOIN stores s ON a.period = s.period
"""

MONTHLY_STORE_KPIS_SQL = """
WITH priced AS (
  SELECT l.store_id, date_trunc('month', CAST(l.date AS DATE))::DATE AS month,
         l.product_id, l.sales_code, l.quantity * p.unit_price AS rev,
         p.product_id IS NOT NULL AS matched
  FROM receipt_lines l LEFT JOIN products p ON l.product_id = p.product_id
  WHERE l.store_id IS NOT NULL AND l.date IS NOT NULL),
agg AS (
  SELECT store_id, month, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue,
         count(DISTINCT product_id) AS distinct_products,
         count(DISTINCT sales_code) AS distinct_sales
  FROM priced GROUP BY store_id, month HAVING bool_or(matched))
SELECT store_id, month, revenue, distinct_products, distinct_sales,
       CAST(revenue AS DOUBLE) / nullif(distinct_sales, 0) AS avg_ticket
FROM agg
"""
