"""Approximate KPIs, frequent product sets, segments and forecasts."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

from pyspark.sql import functions as F

from storepulse.operators import approx, baskets, forecast
from storepulse.operators.kpis import period_kpis
from storepulse.operators.tickets import ytd_tickets
from storepulse.tables import Tables

AS_OF = dt.date(2024, 11, 29)


def test_approx_distinct_within_tolerance(spark, sample_dir):
    t = Tables(spark, sample_dir)
    exact = {(r[0], r[1]): r for r in period_kpis(t.receipt_lines, t.products, AS_OF).collect()}
    est = {(r[0], r[1]): r for r in approx.approx_distinct_products(t.receipt_lines, t.products, AS_OF).collect()}
    assert set(exact) == set(est)
    for key, row in exact.items():
        for exact_value, estimate in ((row["distinct_products"], est[key][2]), (row["distinct_sales"], est[key][3])):
            assert abs(estimate - exact_value) <= max(2, 0.1 * exact_value)


def test_ticket_quantiles_are_ticket_values_near_the_exact_rank(spark, sample_dir):
    t = Tables(spark, sample_dir)
    tickets = ytd_tickets(t.receipt_lines, t.products, AS_OF)
    values = {}
    for r in tickets.select("store_id", F.col("ticket_revenue").cast("double").alias("v")).collect():
        values.setdefault(r["store_id"], []).append(r["v"])
    for r in approx.approx_ticket_quantiles(t.receipt_lines, t.products, AS_OF).collect():
        vals = sorted(values[r["store_id"]])
        n = len(vals)
        assert r["tickets"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            tolerance = max(1, 0.01 * n)
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tolerance


def test_top_products_within_tolerance(spark, sample_dir):
    t = Tables(spark, sample_dir)
    lines = t.receipt_lines.where(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("date").cast("date").between(F.lit(dt.date(2024, 1, 1)), F.lit(AS_OF))
    )
    units = {r[0]: r[1] for r in lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity")))).collect() if r[1] is not None}
    total = sum(units.values())
    kth = sorted(units.values(), reverse=True)[19]
    got = approx.approx_top_products(t.receipt_lines, AS_OF, 20).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert units[r["product_id"]] >= kth - 0.001 * total
        assert abs(r["units_estimate"] - units[r["product_id"]]) <= 0.001 * total


def brute_force_itemsets(basket_list, min_count):
    counts = {}
    for items in basket_list:
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_itemsets_match_brute_force(spark, sample_dir):
    t = Tables(spark, sample_dir)
    start, end = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    basket_list = [r["items"] for r in baskets.baskets(t.receipt_lines, start, end).collect()]
    small = [b for b in basket_list if len(b) <= 12]
    assert len(small) == len(basket_list)
    min_support = 0.002
    min_count = math.ceil(min_support * len(basket_list))
    expected = brute_force_itemsets(basket_list, min_count)
    got = {tuple(r["items"]): r["sales"] for r in baskets.frequent_itemsets(t.receipt_lines, start, end, min_support).collect()}
    assert got == expected
    pairs = {(r["product_a"], r["product_b"]): r["sales"]
             for r in baskets.frequent_product_pairs(t.receipt_lines, start, end, 5).collect()}
    assert pairs == {k: v for k, v in brute_force_itemsets(basket_list, 5).items() if len(k) == 2}


def test_forecast_beats_a_flat_guess_on_held_out_weeks(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    cut = dt.date(2024, 10, 31)
    fc = forecast.daily_revenue_forecast(t.receipt_lines, t.products, cut, horizon_days=28)
    from storepulse.operators.history import kpi_history

    actual = kpi_history(t.receipt_lines, t.products, cut + dt.timedelta(days=1), cut + dt.timedelta(days=28)).where(
        "period = 'daily'"
    ).select("store_id", F.col("report_date").alias("forecast_date"), F.col("revenue").cast("double").alias("y"))
    joined = fc.join(actual, ["store_id", "forecast_date"], "left").fillna(0.0, ["y"])
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_revenue") - F.col("y"))).alias("model"),
        F.avg(F.abs(F.col("y"))).alias("zero"),
    ).first()
    assert err["model"] < err["zero"]


def test_attainment_probability_is_a_probability(spark, sample_dir):
    t = Tables(spark, sample_dir)
    rows = forecast.target_attainment_forecast(t.receipt_lines, t.products, t.targets, AS_OF).collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    z = spark.createDataFrame([(-1.0,), (0.0,), (1.96,)], "z double")
    cdf = [r[0] for r in z.select(forecast.normal_cdf(F.col("z"))).collect()]
    assert abs(cdf[0] - 0.158655) < 1e-6 and abs(cdf[1] - 0.5) < 1e-7 and abs(cdf[2] - 0.975002) < 1e-6
