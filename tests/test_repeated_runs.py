"""What repeated and stopped runs leave behind, on small made-up tables."""

import datetime as dt

import pytest

from storepulse import jobs
from storepulse.sources import sales
from tests.fixtures import LINE_SCHEMA, LINES, PRODUCT_SCHEMA, PRODUCTS


def stopped(*_):
    raise InterruptedError


def test_a_stopped_load_adds_its_lines_once(spark, out_dir, monkeypatch):
    lines = spark.createDataFrame(LINES, LINE_SCHEMA)
    table, quarantine = f"{out_dir}/sales", f"{out_dir}/unusable"
    first, second = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    started = sales.incremental_sales_load(lines, table, quarantine, first).count()
    assert 0 < started < len(LINES)
    with monkeypatch.context() as stop, pytest.raises(InterruptedError):  # the next load stops after its data, before its watermark
        stop.setattr(type(spark), "createDataFrame", stopped)
        sales.incremental_sales_load(lines, table, quarantine, dt.datetime(2024, 3, 17))
    for _ in range(2):
        assert sales.incremental_sales_load(lines, table, quarantine, second).count() == len(LINES) - 1
    assert spark.read.parquet(quarantine).count() == 1


def test_dates_that_lost_their_lines_lose_their_history(spark, out_dir):
    settings = {"outDir": f"{out_dir}/out", "fromDate": "2024-01-01", "toDate": "2024-03-20"}
    for name, value in settings.items():
        spark.conf.set(f"storepulse.{name}", value)
    try:
        spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA).write.parquet(f"{out_dir}/products.parquet")
        for rows in (LINES, [line for line in LINES if line[2] == "S02"]):
            spark.createDataFrame(rows, LINE_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/receipt_lines.parquet")
            found = {(str(r.report_date), r.store_id) for r in jobs.kpi_history_backfill(spark, out_dir).collect()}
            assert (("2024-01-01", "S03") in found) == (rows is LINES)
        assert found == {(f"2024-03-{day}", "S02") for day in range(15, 21)}
    finally:
        for name in settings:
            spark.conf.unset(f"storepulse.{name}")
