"""Streaming jobs over arrival files, with a stop and restart in the middle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse.sources.sales import split_lines
from storepulse.streaming import ingest, kpis
from storepulse.streaming.sources import line_stream
from tests.fixtures import LINES, Edge, ts

# Made-up arrivals: a repeated line, a line loaded weeks late and lines without store or date.
EXTRA = [
    (1, ts("2024-03-15"), "S01", "P1", 1, ts("2024-03-16", "02:00:00")),
    (50, ts("2024-03-01"), "S02", "P2", 2, ts("2024-04-20")),
    (51, None, "S02", "P2", 2, ts("2024-03-02")),
    (52, ts("2024-03-02"), None, "P2", 2, ts("2024-03-03")),
]


def arrivals(spark, folder, lines):
    """Write lines as three files in load order; return a function delivering the next file."""
    ordered = sorted(lines, key=lambda r: r[5])
    chunks = [ordered[:6], ordered[6:12], ordered[12:]]
    state = {"next": 0}

    def deliver():
        i = state["next"]
        spark.createDataFrame(chunks[i], Edge(spark).receipt_lines.schema).coalesce(1).write.parquet(
            f"{folder}/part={i}"
        )
        state["next"] = i + 1

    return deliver


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_survives_restart(spark, tmp_path):
    lines = LINES + EXTRA
    deliver = arrivals(spark, str(tmp_path / "src"), lines)
    out = str(tmp_path / "out")
    for _ in range(3):
        deliver()
        ingest.run_sales_ingest(line_stream(spark, str(tmp_path / "src"), 1), f"{out}/sales", f"{out}/q", f"{out}/ck")
    kept, quarantined = split_lines(Edge(spark, lines=lines).receipt_lines)
    got = ingest.read_sales_table(spark, f"{out}/sales")
    assert rows(got) == rows(kept)
    assert rows(ingest.read_quarantine(spark, f"{out}/q").select(*quarantined.columns)) == rows(quarantined)


def _daily_truth(e):
    from storepulse.operators.history import kpi_history

    hist = kpi_history(e.receipt_lines, e.products, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    return hist.where("period = 'daily'").select(
        "store_id", F.col("report_date").alias("sale_date"), "revenue", "distinct_products", "distinct_sales",
        "avg_ticket",
    )


def test_store_day_kpis_stream_matches_batch(spark, tmp_path):
    lines = LINES + EXTRA
    e = Edge(spark, lines=lines)
    deliver = arrivals(spark, str(tmp_path / "src"), lines)
    inc = None
    for _ in range(3):
        deliver()
        q, inc = kpis.start_store_day_kpis(line_stream(spark, str(tmp_path / "src"), 1), e.products,
                                           str(tmp_path / "state"), str(tmp_path / "ck"))
        q.awaitTermination()
        if inc is not None and _ == 1:
            inc.compact(spark, upto_batch=0)
    assert rows(inc.current(spark)) == rows(_daily_truth(e))
    inc.compact(spark, upto_batch=10)
    assert rows(inc.current(spark)) == rows(_daily_truth(e))


def test_late_lines_are_routed_and_days_closed(spark, tmp_path):
    lines = LINES + EXTRA
    e = Edge(spark, lines=lines)
    deliver = arrivals(spark, str(tmp_path / "src"), lines)
    inc = None
    for _ in range(3):
        deliver()
        queries, inc = kpis.start_late_line_routing(
            line_stream(spark, str(tmp_path / "src"), 1), e.products, str(tmp_path / "state"),
            str(tmp_path / "late"), str(tmp_path / "ck"), allowed_hours=30,
        )
        for q in queries:
            q.awaitTermination()
    late = spark.read.parquet(str(tmp_path / "late"))
    assert [r["sales_code"] for r in late.collect()] == [50]
    timely = Edge(spark, lines=[r for r in lines if r[0] != 50])
    assert rows(inc.current(spark)) == rows(_daily_truth(timely))
    closed = spark.read.parquet(str(tmp_path / "state" / "closed"))
    assert closed.groupBy("store_id", "sale_date").count().where("count > 1").count() == 0
    assert closed.where((F.col("store_id") == "S02") & (F.col("sale_date") == F.lit(dt.date(2024, 3, 1)))).count() == 0
    assert closed.where((F.col("store_id") == "S01") & (F.col("sale_date") == F.lit(dt.date(2024, 3, 1)))).count() == 1


def test_ytd_revenue_stream_matches_batch(spark, tmp_path):
    lines = LINES + EXTRA
    e = Edge(spark, lines=lines)
    deliver = arrivals(spark, str(tmp_path / "src"), lines)
    for _ in range(3):
        deliver()
        kpis.start_ytd_revenue(line_stream(spark, str(tmp_path / "src"), 1), e.products, str(tmp_path / "u"),
                               str(tmp_path / "ck")).awaitTermination()
    got = {(r["store_id"], r["year"]): (r["revenue"], r["lines"]) for r in
           kpis.current_ytd_revenue(spark, str(tmp_path / "u")).collect()}
    assert got[("S01", 2024)][1] == 8
    assert str(got[("S01", 2024)][0]) == "5000.00"
    assert got[("S03", 2023)] == (got[("S03", 2023)][0], 1)
    assert ("S07", 2024) not in got


def test_keys_of_a_month_are_written_by_several_tasks_and_a_repeated_batch_counts_once(spark, tmp_path):
    # Made-up lines of one month in twenty stores.
    lines = [(i, ts("2024-03-01"), f"S{i % 20:02d}", "P1", 1, ts("2024-03-02")) for i in range(60)]
    e = Edge(spark, lines=lines)
    batch = kpis._usable(e.receipt_lines).drop("loaded_at")
    increments = kpis.StoreDayIncrements(e.products, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        increments.apply(batch, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(increments.keys_path).inputFiles()) > 1
    once = rows(increments.current(spark))
    increments.apply(batch, 0)
    assert len(once) == 20 and rows(increments.current(spark)) == once
    increments.apply(batch, 1)
    assert {(r["distinct_products"], r["distinct_sales"]) for r in increments.current(spark).collect()} == {(1, 3)}
