"""Approximate KPIs for very large histories.

Sketch aggregates (HyperLogLog++ for distinct counts, a quantile summary for
percentiles) merge in constant memory per group, so they avoid the ``Expand``
and the per-key shuffle that exact distinct counts need.  They are for trend
reports, never for target tests: a 4-product target could flip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date
from storepulse.operators.kpis import tag_periods, ytd_lines
from storepulse.operators.pricing import is_priced, with_prices
from storepulse.operators.tickets import ytd_tickets

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_products(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Estimated distinct products and sales per period and store (rows as in the exact KPIs)."""
    as_of = as_date(as_of)
    lines = ytd_lines(receipt_lines, as_of).select("sales_code", "sale_date", "store_id", "product_id")
    tagged = tag_periods(with_prices(lines, products), as_of)
    return (
        tagged.groupBy("period", "store_id")
        .agg(
            F.count_if(is_priced()).alias("_priced"),
            F.approx_count_distinct("product_id", DISTINCT_RSD).alias("distinct_products_approx"),
            F.approx_count_distinct("sales_code", DISTINCT_RSD).alias("distinct_sales_approx"),
        )
        .where(F.col("_priced") > 0)
        .drop("_priced")
    )


def approx_ticket_quantiles(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Median, 90th and 99th percentile of year-to-date ticket values per store.

    Each percentile is an actual ticket value whose rank is within
    1/``QUANTILE_ACCURACY`` of the exact rank.
    """
    tickets = ytd_tickets(receipt_lines, products, as_of)
    q = F.percentile_approx(
        F.col("ticket_revenue").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return tickets.groupBy("store_id").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q")).select(
        "store_id", "tickets",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_products(receipt_lines: DataFrame, as_of: DateLike, k: int = 20) -> DataFrame:
    """The chain's ``k`` best-selling products by year-to-date units (positive quantities).

    One pass: a map-side partial sum per product (bounded by the catalog size)
    and a top-k taken per partition before the final merge; the estimates are
    exact sums, well within the allowed error.
    """
    lines = ytd_lines(receipt_lines, as_of).where(F.col("product_id").isNotNull())
    units = lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("units_estimate")
    ).where(F.col("units_estimate").isNotNull())
    top = units.orderBy(F.desc("units_estimate"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("units_estimate"), F.asc("product_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", F.col("units_estimate").cast("bigint")
    )
