"""Store KPIs on hand-built edge cases and their variations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storepulse.operators import kpis
from tests.fixtures import AS_OF, EXPECTED_PERIOD_KPIS, LINES, PRODUCTS, Edge, ts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_period_kpis_edge_cases(spark):
    e = Edge(spark)
    assert rows(kpis.period_kpis(e.receipt_lines, e.products, AS_OF)) == sorted(EXPECTED_PERIOD_KPIS)


def test_time_of_day_is_ignored(spark):
    lines = [l if l[0] != 10 else (10, ts("2024-03-15", "10:30:00"), *l[2:]) for l in LINES]
    e = Edge(spark, lines=lines)
    assert rows(kpis.period_kpis(e.receipt_lines, e.products, AS_OF)) == sorted(EXPECTED_PERIOD_KPIS)


def test_new_year_report_covers_only_that_day(spark):
    e = Edge(spark)
    got = rows(kpis.period_kpis(e.receipt_lines, e.products, dt.date(2023, 12, 31)))
    assert got == [
        ("daily", "S03", Decimal("2000.00"), 1, 1, 2000.0),
        ("ytd", "S03", Decimal("2000.00"), 1, 1, 2000.0),
    ]


def test_repeated_catalog_id_multiplies_revenue_only(spark):
    e = Edge(spark, products=PRODUCTS + [("P1", "Coat", Decimal("250.00"))])
    got = {(r[0], r[1]): r for r in rows(kpis.period_kpis(e.receipt_lines, e.products, AS_OF))}
    assert got[("daily", "S02")][2] == Decimal("1000.00")
    assert got[("daily", "S02")][3:5] == (2, 2)


def test_null_sale_code_gives_null_ticket(spark):
    lines = [l if l[0] != 10 else (None, *l[1:]) for l in LINES]
    e = Edge(spark, lines=lines)
    got = {(r[0], r[1]): r for r in rows(kpis.period_kpis(e.receipt_lines, e.products, AS_OF))}
    assert got[("daily", "S05")][4] == 0
    assert got[("daily", "S05")][5] is None


def test_day_without_sales_has_no_daily_rows(spark):
    e = Edge(spark)
    got = rows(kpis.period_kpis(e.receipt_lines, e.products, dt.date(2024, 3, 14)))
    assert got and all(r[0] == "ytd" for r in got)


def test_summary_requires_both_periods_unless_asked(spark):
    e = Edge(spark)
    k = kpis.period_kpis(e.receipt_lines, e.products, AS_OF)
    both = {r[0] for r in kpis.kpi_summary(k).collect()}
    either = {r[0] for r in kpis.kpi_summary(k, require_both=False).collect()}
    assert both == {"S01", "S02", "S05", "S06", "S99"}
    assert either == both | {"S03"}


def test_results_do_not_depend_on_partitioning(spark):
    e = Edge(spark)
    one = rows(kpis.period_kpis(e.receipt_lines.coalesce(1), e.products, AS_OF))
    many = rows(kpis.period_kpis(e.receipt_lines.repartition(7), e.products.repartition(3), AS_OF))
    assert one == many


def test_chain_counts_a_shared_sale_code_once(spark):
    lines = LINES + [(1, ts("2024-03-15"), "S02", "P2", 1, ts("2024-03-16"))]
    e = Edge(spark, lines=lines)
    chain = {r["period"]: r for r in kpis.chain_kpis(e.receipt_lines, e.products, AS_OF).collect()}
    # sale codes of the day: 1, 2, 6, 7, 10, 11, 12, 13 (code 1 used by S01 and S02)
    assert chain["daily"]["distinct_sales"] == 8
    assert chain["daily"]["stores"] == 5
