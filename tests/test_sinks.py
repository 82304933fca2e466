"""Workbook export, snapshots, the outbox and the daily run on the edge tables."""

from __future__ import annotations

import datetime as dt
import os

from storepulse.operators import ranking
from storepulse.operators.kpis import period_kpis
from storepulse.plans import daily_job
from storepulse.sinks import snapshots
from tests.fixtures import AS_OF, Edge


def test_ranking_snapshot_rows(spark, out_dir):
    e = Edge(spark)
    ranked = ranking.store_ranking(period_kpis(e.receipt_lines, e.products, AS_OF), e.stores)
    got = snapshots.ranking_snapshot(ranked, f"{out_dir}/rank", AS_OF)
    daily = [r["store_id"] for r in got.where("period = 'daily'").orderBy("rank").collect()]
    ytd = [r["store_id"] for r in got.where("period = 'ytd'").orderBy("rank").collect()]
    assert daily == ["S01", "S02", "S05", "S06"]
    assert ytd == ["S01", "S03", "S02", "S05", "S06"]


def _inputs(e):
    return daily_job.Inputs(e.receipt_lines, e.products, e.stores, e.recipients, e.targets)


def _outbox(df):
    return sorted(
        (r["audience"], r["store_id"] or "", r["recipient"], tuple(r["attachments"]), tuple(r["missing_attachments"]))
        for r in df.collect()
    )


def test_daily_job_outbox_and_rerun(spark, out_dir):
    e = Edge(spark)
    first = _outbox(daily_job.run_daily(_inputs(e), AS_OF, out_dir, "me@example.org", "Team", "qa@example.org"))
    managers = [r for r in first if r[0] == "manager"]
    assert len(managers) == 6 and len([r for r in first if r[0] == "board"]) == 1
    by_store = {r[1]: r for r in managers}
    assert by_store["S01"][2] == "qa+alex@example.org"
    assert by_store["S02"][2] == "sam@example.org"
    assert by_store["S04"][3] == () and by_store["S04"][4] == ("quiet_corner/quiet_corner_2024_03_15_sales.xlsx",)
    assert by_store["S07"][3] == () and by_store["S07"][4] == ("pop_up_a_b/pop_up_a_b_2024_03_15_sales.xlsx",)
    assert by_store["S05"][3] == ("grosse_strasse/grosse_strasse_2024_03_15_sales.xlsx",)
    board = [r for r in first if r[0] == "board"][0]
    assert board[3] == ("board_of_directors/daily_ranking_2024_03_15.xlsx",
                        "board_of_directors/ytd_ranking_2024_03_15.xlsx")
    second = _outbox(daily_job.run_daily(_inputs(e), AS_OF, out_dir, "me@example.org", "Team", "qa@example.org"))
    assert second == first
    stored = spark.read.parquet(daily_job.Layout(out_dir).outbox)
    assert stored.count() == len(first)
