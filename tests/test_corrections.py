"""Corrected reports, snapshot comparisons, repairs, both sales channels and demand, on small made-up tables."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.operators import demand, history
from storepulse.operators.kpis import period_kpis
from storepulse.operators.repairs import repaired_kpis
from storepulse.plans import consolidation, corrections
from storepulse.sinks.snapshots import sales_snapshot, sales_snapshot_changes
from storepulse.sources.recipients import recipient_routing
from tests.fixtures import AS_OF, LINE_SCHEMA, LINES, Edge, ts

GOALS = {("daily", "revenue"): 300, ("daily", "distinct_products"): 2, ("daily", "avg_ticket"): 200, ("ytd", "revenue"): 2000, ("ytd", "distinct_products"): 3, ("ytd", "avg_ticket"): 220}
PRICES = {"P1": 250, "P2": 100, "P3": 400, "P4": 50}


def statuses(lines, store, day):
    """The six target results of a store's report, from the lines given."""
    found = {}
    for period in ("daily", "ytd"):
        own = [x for x in lines if x[2] == store and x[1].year == day.year and x[1].date() <= day and (period == "ytd" or x[1].date() == day)]
        priced = any(x[3] in PRICES for x in own)
        revenue = sum(x[4] * PRICES[x[3]] for x in own if x[3] in PRICES)
        sales = len({x[0] for x in own})
        values = {"revenue": revenue, "distinct_products": len({x[3] for x in own}), "avg_ticket": revenue / max(sales, 1)}
        for kpi, value in values.items():
            found[period, kpi] = "no_data" if not priced else "met" if value >= GOALS[period, kpi] else "missed"
    return found


def test_corrections_equal_a_report_per_day(spark):
    rng, lines = random.Random(8), []
    for code in range(160):
        day = dt.datetime(2023, 12, 24) + dt.timedelta(days=rng.randrange(16))
        late = rng.choice([0, 0, 0, 1, 2, 9])
        loaded = day + dt.timedelta(days=1 + late, hours=rng.choice([2, 6, 7]))
        lines.append((code // 2, day, rng.choice(["S01", "S02", "S03", "S06"]), rng.choice([*PRICES, "P9"]), rng.choice([1, 1, 2, -1]), loaded))
    people = [("S01", "A", "a@x.example"), ("S01", "A", "a@x.example"), ("S02", "B <b>", "b@x.example"), ("S03", "C", None), ("BOARD", "D", "d@x.example")]
    tables = Edge(spark, lines=lines, recipients=people, targets=[(*key, Decimal(goal)) for key, goal in GOALS.items()])
    start, end = dt.date(2023, 12, 26), dt.date(2024, 1, 6)
    reported = history.reported_history(tables.receipt_lines, tables.products, start, end, 6)
    changes = corrections.changed_statuses(reported, history.kpi_history(tables.receipt_lines, tables.products, start, end), tables.targets)
    routed = recipient_routing(tables.recipients, tables.stores, changes)
    messages = corrections.correction_messages(changes, routed, "from@x.example", "Ann & Co").collect()
    wanted = []
    for n in range((end - start).days + 1):
        day = start + dt.timedelta(days=n)
        known = [x for x in lines if x[5] <= dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, hours=6)]
        for store, address in [("S01", "a@x.example")] * 2 + [("S02", "b@x.example")]:
            before, now = statuses(known, store, day), statuses(lines, store, day)
            changed = [(*key, before[key], now[key]) for key in GOALS if before[key] != now[key]]
            if changed:
                wanted.append((day, store, address, changed))
    assert sorted((m.report_date, m.store_id, m.recipient, [tuple(c) for c in m.changes]) for m in messages) == sorted(wanted)
    assert len(wanted) > 10
    for m in messages:
        assert m.report_date.strftime("%m/%d") in m.html_body and "Ann &amp; Co" in m.html_body
        assert ("Harbor &amp; Pier" if m.store_id == "S02" else "North Gate") in m.html_body


def test_snapshot_changes(spark, out_dir):
    schema = "store_id string, sales_code bigint, date_text string, product_name string, store_name string, quantity int, unit_price decimal(18,2)"
    price = Decimal("5.00")
    stays, gone, repeated = ("S01", 1, "2024/01/02", None, "One", 1, price), ("S01", 2, "2024/01/02", "Coat", "One", 1, price), ("S02", None, "2024/01/03", "Coat", "Two", 1, None)
    changed, late, new = (*gone[:5], 3, price), ("S03", 9, "2024/01/31", "Belt", None, 1, price), ("S01", 5, "2024/02/01", "Belt", "One", 1, price)
    sales_snapshot(spark.createDataFrame([stays, gone, repeated], schema), out_dir, "2024-01-31")
    sales_snapshot(spark.createDataFrame([stays, changed, repeated, repeated, late, new], schema), out_dir, "2024-02-29")
    found = sales_snapshot_changes(spark, out_dir, "2024-01-31", "2024-02-29").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(*gone, 1, 0), (*changed, 0, 1), (*repeated, 1, 2), (*late, 0, 1)], key=str)
    assert sales_snapshot_changes(spark, out_dir, "2024-01-31", "2024-01-31").count() == 0


def test_each_defect_is_repaired(spark):
    clean = Edge(spark)
    for row in repaired_kpis(clean.receipt_lines, clean.products, clean.stores, AS_OF).collect():
        assert row.reported_revenue == row.revenue and row.reported_avg_ticket == row.avg_ticket
    # Each defect is made up: a line sent twice, ids in another case or with blanks, and a product listed twice.
    lines = [LINES[0], LINES[0], (*LINES[1][:2], "s01", *LINES[1][3:]), (*LINES[2][:3], "p3 ", *LINES[2][4:]), (7, ts("2024-03-15"), "X9", "P4", 1, ts("2024-03-16"))]
    products = [("P1", "Coat", Decimal(250)), ("P1", "Coat, old price", Decimal(300)), ("P2", "Scarf", None), ("P2", "Scarf", Decimal(100)), ("P3", "Boots", Decimal(400)), ("P4", "Belt", Decimal(50))]
    dirty = Edge(spark, lines=lines, products=products)
    found = {r.store_id: tuple(r)[2:] for r in repaired_kpis(dirty.receipt_lines, dirty.products, dirty.stores, AS_OF).where("period = 'daily'").collect()}
    assert found == {
        "S01": (Decimal(1100), Decimal(950), 2, 3, 2, 2, 550.0, 475.0),
        "s01": (Decimal(300), None, 1, None, 1, None, 300.0, None),
        "X9": (Decimal(50), Decimal(50), 1, 1, 1, 1, 50.0, 50.0),
    }


UPLOADS = "path string, row_number int, sales_code bigint, sale_date date, store_id string, product_id string, quantity int"


def test_one_table_from_both_channels(spark, out_dir):
    tables = Edge(spark)
    location = f"{out_dir}/sales"
    none = spark.createDataFrame([], UPLOADS)
    alone = consolidation.consolidated_kpis(consolidation.consolidate_sales(tables.receipt_lines, none, location), tables.products, AS_OF).collect()
    assert {r.upload_lines for r in alone} == {0}
    assert sorted(tuple(r)[:-1] for r in alone) == sorted(map(tuple, period_kpis(tables.receipt_lines, tables.products, AS_OF).collect()))
    rows = [("a", 2, 50, AS_OF, "S04", "P1", 2), ("a", 3, 50, AS_OF, "S01", "P9", 2), ("a", 4, 51, None, "S01", "P1", 1), ("a", 5, 52, dt.date(2024, 1, 5), "S01", "P2", 1)]
    for _ in range(2):  # a second run replaces the table
        table = consolidation.consolidate_sales(tables.receipt_lines, spark.createDataFrame(rows, UPLOADS), location)
        assert table.count() == len(LINES) - 1 + 3
        found = {(r.period, r.store_id): (r.revenue, r.upload_lines) for r in consolidation.consolidated_kpis(table, tables.products, AS_OF).collect()}
        assert found["daily", "S04"] == found["ytd", "S04"] == (Decimal(500), 1)
        assert (found["daily", "S01"], found["ytd", "S01"], found["ytd", "S02"]) == ((Decimal(1000), 1), (Decimal(1250), 2), (Decimal(500), 0))
        reasons = spark.read.parquet(f"{location}_quarantine").select("channel", "reason").collect()
        assert sorted(map(tuple, reasons)) == [("till", "null_store"), ("upload", "null_date")]


def test_days_by_channel(spark):
    lines = [(1, ts("2024-03-01", "10:00:00"), "S01", "P1", 1, ts("2024-03-02"))] * 2 + [(2, ts("2024-03-02"), "S01", None, None, ts("2024-03-03")), (3, None, "S01", "P1", 1, ts("2024-03-03"))]
    uploads = [("a", 2, None, dt.date(2024, 3, 1), "S01", None, None), ("a", 3, 1, dt.date(2024, 3, 1), "S01 ", "P1", 1), ("a", 4, 1, dt.date(2024, 3, 1), None, "P1", 1)]
    found = consolidation.store_day_completeness(spark.createDataFrame(lines, LINE_SCHEMA), spark.createDataFrame(uploads, UPLOADS))
    first = dt.date(2024, 3, 1)
    assert sorted(map(tuple, found.collect())) == [("S01", first, 2, 1, "both"), ("S01", dt.date(2024, 3, 2), 1, 0, "till_only"), ("S01 ", first, 0, 1, "upload_only")]


def test_demand_beats_simple_guesses_on_held_out_weeks(spark, sample_dir):
    lines = spark.read.parquet(f"{sample_dir.rsplit('/', 1)[0]}/sf0.01/receipt_lines.parquet")
    for as_of in (dt.date(2024, 5, 31), dt.date(2024, 9, 30)):
        forecast = demand.product_demand_forecast(lines, as_of).groupBy("store_id", "product_id").agg((F.sum("units") / 4).alias("forecast"))
        week = demand.weekly_units(lines, as_of)
        simple = week.groupBy("store_id", "product_id").agg((F.sum("units") / 60).alias("mean"), F.sum(F.when(F.col("week") == 0, F.col("units")).otherwise(0)).alias("last"))
        sold = demand.weekly_units(lines, as_of + dt.timedelta(weeks=4)).where("week < 4").groupBy("store_id", "product_id").agg((F.sum("units") / 4).alias("sold"))
        both = forecast.join(simple, ["store_id", "product_id"]).join(sold, ["store_id", "product_id"], "left").fillna(0.0, ["sold"])
        errors = both.agg(*[F.avg(F.pow(F.col(name) - F.col("sold"), F.lit(2))).alias(name) for name in ("forecast", "mean", "last")]).first()
        assert errors.forecast < errors["mean"] and errors.forecast < errors["last"], errors


def test_demand_without_sales(spark):
    assert demand.product_demand_forecast(spark.createDataFrame([], LINE_SCHEMA), AS_OF).count() == 0


def test_repeated_recipients_each_get_a_message(spark, odd_dir):
    recipients = spark.read.parquet(f"{odd_dir}/recipients.parquet")
    stores = spark.read.parquet(f"{odd_dir}/stores.parquet")
    wanted = recipients.where("store_id <> 'BOARD' and email is not null").join(stores, "store_id", "left_semi").groupBy("store_id").count()
    wanted = {r["store_id"]: r["count"] for r in wanted.collect()}
    messages = jobs.manager_messages(spark, odd_dir).groupBy("store_id").count()
    assert {r["store_id"]: r["count"] for r in messages.collect()} == wanted
    assert recipients.count() > recipients.distinct().count()
