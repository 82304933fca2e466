"""KPI values against targets.

Targets are one goal per period and KPI, the same for every store.  The target
table is folded to its distinct (period, kpi) rows of the known periods and
KPIs, so it holds at most six rows and is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.kpis import KPIS, PERIODS

# The three KPIs of a report table, in display order: key, display name, kind.
KPI_DEFINITIONS = (
    ("revenue", "Revenue", "currency"),
    ("distinct_products", "Distinct Products", "integer"),
    ("avg_ticket", "Avg Ticket", "currency"),
)


def target_table(targets: DataFrame) -> DataFrame:
    """Distinct targets of the known periods and KPIs (at most six rows)."""
    return (
        targets.where(F.col("period").isin(*PERIODS) & F.col("kpi").isin(*KPIS))
        .groupBy("period", "kpi")
        .agg(F.min("target").alias("target"))
    )


def scorecard(summary: DataFrame, targets: DataFrame, keys: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Six rows per store of a wide KPI summary: value, target and status.

    ``status`` is ``no_data`` when the value is null, ``met`` when the value is
    at least the target (compared unrounded), else ``missed``.  Year-to-date
    values face the full annual target.
    """
    cells = []
    for period in PERIODS:
        for position, (kpi, display, kind) in enumerate(KPI_DEFINITIONS, start=1):
            cells.append(
                F.struct(
                    F.lit(period).alias("period"),
                    F.lit(kpi).alias("kpi"),
                    F.lit(position).alias("position"),
                    F.lit(display).alias("display_name"),
                    F.lit(kind).alias("kind"),
                    F.col(f"{kpi}_{period}").cast("double").alias("value"),
                )
            )
    long = summary.select(*keys, F.inline(F.array(*cells)))
    scored = long.join(F.broadcast(target_table(targets)), ["period", "kpi"], "left")
    status = (
        F.when(F.col("value").isNull(), "no_data")
        .when(F.col("value") >= F.col("target"), "met")
        .otherwise("missed")
    )
    return scored.select(
        *keys, "period", "kpi", "position", "display_name", "kind", "value", "target",
        status.alias("status"),
    )


SCORECARD_SQL = """
WITH s AS (${kpi_summary_all}),
defs(period, kpi, position, display_name, kind) AS (VALUES
  ('daily', 'revenue', 1, 'Revenue', 'currency'),
  ('daily', 'distinct_products', 2, 'Distinct Products', 'integer'),
  ('daily', 'avg_ticket', 3, 'Avg Ticket', 'currency'),
  ('ytd', 'revenue', 1, 'Revenue', 'currency'),
  ('ytd', 'distinct_products', 2, 'Distinct Products', 'integer'),
  ('ytd', 'avg_ticket', 3, 'Avg Ticket', 'currency')),
t AS (SELECT period, kpi, min(target) AS target FROM targets GROUP BY period, kpi),
v AS (
  SELECT s.store_id, d.period, d.kpi, d.position, d.display_name, d.kind,
         CASE d.period || '/' || d.kpi
           WHEN 'daily/revenue' THEN CAST(s.revenue_daily AS DOUBLE)
           WHEN 'daily/distinct_products' THEN CAST(s.distinct_products_daily AS DOUBLE)
           WHEN 'daily/avg_ticket' THEN s.avg_ticket_daily
           WHEN 'ytd/revenue' THEN CAST(s.revenue_ytd AS DOUBLE)
           WHEN 'ytd/distinct_products' THEN CAST(s.distinct_products_ytd AS DOUBLE)
           ELSE s.avg_ticket_ytd END AS value
  FROM s, defs d)
SELECT v.store_id, v.period, v.kpi, CAST(v.position AS INTEGER) AS position, v.display_name, v.kind,
       v.value, t.target,
       CASE WHEN v.value IS NULL THEN 'no_data' WHEN v.value >= t.target THEN 'met' ELSE 'missed' END AS status
FROM v LEFT JOIN t ON v.period = t.period AND v.kpi = t.kpi
"""
