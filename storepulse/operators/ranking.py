"""Store rankings, extremes and revenue shares.

Rankings are computed on the per-store KPI rows, one row per store and period,
so the window that numbers them holds at most one row per listed store.  Only
stores of the store list are ranked; unknown store ids are dropped by the
inner join with ``stores`` (the store list is a small dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKABLE = ("revenue", "distinct_products", "avg_ticket")


def store_ranking(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank listed stores by revenue within each period (1 = highest).

    Ties are broken by ``store_id`` ascending, so ranks are 1..n without gaps.
    """
    w = Window.partitionBy("period").orderBy(F.desc("revenue"), F.asc("store_id"))
    return (
        kpis.join(stores.select("store_id", "store_name"), "store_id")
        .select(
            "period",
            "store_id",
            "store_name",
            "revenue",
            F.row_number().over(w).cast("int").alias("rank"),
        )
    )


def store_ranking_by_metric(kpis: DataFrame, stores: DataFrame, metric: str = "revenue") -> DataFrame:
    """Rank listed stores by any KPI, highest first, nulls last."""
    if metric not in RANKABLE:
        raise ValueError(f"metric must be one of {', '.join(RANKABLE)}, not {metric!r}")
    value = F.col(metric).cast("double")
    w = Window.partitionBy("period").orderBy(F.desc_nulls_last("value"), F.asc("store_id"))
    return (
        kpis.join(stores.select("store_id", "store_name"), "store_id")
        .select("period", "store_id", "store_name", value.alias("value"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def best_worst_store(ranking: DataFrame) -> DataFrame:
    """Per period, the store ranked first and the store ranked last."""
    store = F.struct("store_id", "store_name", "revenue")
    return (
        ranking.groupBy("period")
        .agg(F.min_by(store, "rank").alias("best"), F.max_by(store, "rank").alias("worst"))
        .select(
            "period",
            F.col("best.store_id").alias("best_store_id"),
            F.col("best.store_name").alias("best_store_name"),
            F.col("best.revenue").alias("best_revenue"),
            F.col("worst.store_id").alias("worst_store_id"),
            F.col("worst.store_name").alias("worst_store_name"),
            F.col("worst.revenue").alias("worst_revenue"),
        )
    )


def store_revenue_share(ranking: DataFrame) -> DataFrame:
    """Each ranked store's share of its period's revenue, and the running share by rank."""
    total = F.sum(F.col("revenue").cast("double")).over(Window.partitionBy("period"))
    running = Window.partitionBy("period").orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shared = ranking.withColumn(
        "share", F.when(total != 0, F.col("revenue").cast("double") / total)
    )
    return shared.select(
        "period",
        "store_id",
        "revenue",
        "share",
        F.sum("share").over(running).alias("cumulative_share"),
    )


STORE_RANKING_SQL = """
WITH k AS (${period_kpis})
SELECT k.period, k.store_id, s.store_name, k.revenue,
       CAST(row_number() OVER (PARTITION BY k.period ORDER BY k.revenue DESC, k.store_id) AS INTEGER) AS rank
FROM k JOIN stores s ON k.store_id = s.store_id
"""

STORE_RANKING_BY_METRIC_SQL = """
WITH k AS (${period_kpis}),
v AS (SELECT k.period, k.store_id, s.store_name, CAST(k.${metric} AS DOUBLE) AS value
      FROM k JOIN stores s ON k.store_id = s.store_id)
SELECT period, store_id, store_name, value,
       CAST(row_number() OVER (PARTITION BY period ORDER BY value DESC NULLS LAST, store_id) AS INTEGER) AS rank
FROM v
"""

BEST_WORST_STORE_SQL = """
WITH r AS (${store_ranking}),
n AS (SELECT period, max(rank) AS last FROM r GROUP BY period)
SELECT n.period, b.store_id AS best_store_id, b.store_name AS best_store_name,
       b.revenue AS best_revenue, w.store_id AS worst_store_id,
       w.store_name AS worst_store_name, w.revenue AS worst_revenue
FROM n JOIN r b ON b.period = n.period AND b.rank = 1
JOIN r w ON w.period = n.period AND w.rank = n.last
"""

STORE_REVENUE_SHARE_SQL = """
WITH r AS (${store_ranking}),
t AS (SELECT r.*, sum(CAST(revenue AS DOUBLE)) OVER (PARTITION BY period) AS total FROM r),
s AS (SELECT period, store_id, revenue, rank,
             CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / total END AS share FROM t)
SELECT period, store_id, revenue, share,
       sum(share) OVER (PARTITION BY period ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_share
FROM s
"""
