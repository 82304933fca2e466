"""History over report dates against brute force: one daily query per date."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storepulse.functions.dates import timestamp_lit
from storepulse.operators import history
from storepulse.operators.history import store_day_facts
from storepulse.operators.kpis import period_kpis
from storepulse.tables import Tables
from tests.fixtures import LINES, Edge, ts

# Made-up extra lines: a year boundary, a late arrival and a product first seen mid-range.
EXTRA = [
    (20, ts("2024-03-10"), "S01", "P2", 2, ts("2024-03-11", "01:00:00")),
    (21, ts("2024-03-12"), "S01", "P4", 1, ts("2024-03-20", "09:00:00")),
    (22, ts("2024-03-13"), "S02", "P1", 1, ts("2024-03-14", "05:59:59")),
    (23, ts("2024-03-13"), "S02", "P3", 1, ts("2024-03-14", "06:00:01")),
    (24, ts("2024-01-02"), "S03", "P9", 1, ts("2024-01-03")),
]
START, END = dt.date(2024, 3, 8), dt.date(2024, 3, 16)


def _dates():
    d = START
    while d <= END:
        yield d
        d += dt.timedelta(days=1)


def test_history_equals_daily_query_per_date(spark):
    e = Edge(spark, lines=LINES + EXTRA)
    got = sorted(tuple(r) for r in history.kpi_history(e.receipt_lines, e.products, START, END).collect())
    expected = []
    for d in _dates():
        for r in period_kpis(e.receipt_lines, e.products, d).collect():
            expected.append((d, *tuple(r)))
    assert got == sorted(expected)


def test_running_revenue_restarts_each_year(spark):
    e = Edge(spark, lines=LINES + EXTRA)
    got = {(r["store_id"], r["sale_date"]): r for r in history.ytd_running_revenue(e.receipt_lines, e.products).collect()}
    assert got[("S03", dt.date(2023, 12, 31))]["ytd_revenue"] == Decimal("2000.00")
    assert got[("S03", dt.date(2024, 1, 1))]["ytd_revenue"] == Decimal("800.00")
    assert got[("S01", dt.date(2024, 3, 15))]["ytd_revenue"] == Decimal("1400.00")
    assert got[("S01", dt.date(2024, 3, 15))]["ytd_distinct_products"] == 4


def test_restatement_equals_brute_force(spark):
    e = Edge(spark, lines=LINES + EXTRA)
    cutoff = 6
    got = sorted(tuple(r) for r in history.late_line_restatement(e.receipt_lines, e.products, START, END, cutoff).collect())
    expected = []
    for d in _dates():
        made = dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1, hours=cutoff)
        known = e.receipt_lines.where(F.col("loaded_at") <= timestamp_lit(made))
        now = {(r[0], r[1]): r[2] for r in period_kpis(e.receipt_lines, e.products, d).collect()}
        then = {(r[0], r[1]): r[2] for r in period_kpis(known, e.products, d).collect()}
        window = {
            "daily": (F.col("date").cast("date") == F.lit(d)),
            "ytd": F.col("date").cast("date").between(F.lit(dt.date(d.year, 1, 1)), F.lit(d)),
        }
        for period, cond in window.items():
            late = (
                e.receipt_lines.where(cond & F.col("store_id").isNotNull())
                .where(F.col("loaded_at") > timestamp_lit(made))
                .groupBy("store_id").count().collect()
            )
            late_by_store = {r[0]: r[1] for r in late}
            for store in set(late_by_store) | {k[1] for k in now if k[0] == period}:
                rep = then.get((period, store), Decimal("0.00"))
                cur = now.get((period, store), Decimal("0.00"))
                n = late_by_store.get(store, 0)
                if rep != cur or n > 0:
                    expected.append((d, period, store, rep, cur, n))
    assert got == sorted(expected)


def test_streaks_pick_the_longest_then_earliest_run(spark):
    # Made-up daily revenue: S01 meets the 1000 target on 3/8-3/9 and 3/11-3/12.
    lines = [
        (30 + i, ts(day), "S01", "P1", 4, ts(day))
        for i, day in enumerate(["2024-03-08", "2024-03-09", "2024-03-11", "2024-03-12"])
    ] + [(40, ts("2024-03-10"), "S01", "P2", 1, ts("2024-03-10"))]
    e = Edge(spark, lines=lines)
    hist = history.kpi_history(e.receipt_lines, e.products, START, END)
    target = spark.createDataFrame([("daily", Decimal("1000.00"))], "period string, target decimal(18,2)")
    got = [tuple(r) for r in history.target_streaks(hist, target).collect()]
    assert got == [("S01", 2, dt.date(2024, 3, 8), dt.date(2024, 3, 9))]


def test_weekday_counts():
    assert history.weekday_counts(dt.date(2024, 3, 4), dt.date(2024, 3, 17)) == {d: 2 for d in range(1, 8)}
    assert sum(history.weekday_counts(dt.date(2023, 10, 1), dt.date(2024, 12, 31)).values()) == 458


def test_revenue_per_day_leaves_out_the_counting_of_sales(spark, sample_dir):
    t = Tables(spark, sample_dir)
    facts = store_day_facts(t.receipt_lines, t.products)
    revenue = facts.select("store_id", "day", "day_revenue", "ytd_revenue")
    assert "sales_code" not in revenue._jdf.queryExecution().executedPlan().toString()
    assert sorted(revenue.collect()) == sorted(facts.select(*revenue.columns, "ytd_sales").drop("ytd_sales").collect())
