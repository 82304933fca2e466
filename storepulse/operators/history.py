"""KPI history over a range of report dates, in one pass over the sale lines.

Running the daily query once per report date would rescan the year for every
date.  Instead the lines are reduced once to small per-store-day facts:

* the day's revenue, priced-line count and distinct products and sales;
* for each product (and each sale code) the first day it appears in the
  store's year, so year-to-date distinct counts become running sums of
  "first seen" counts.

Year-to-date values for every report date are then running sums over each
store's days within a year (a window over at most 366 rows per store and
year), and each change point is expanded over the report dates it holds for.
The output has one row per report date and store by nature; nothing larger is
ever materialised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date, date_lit, day_of, year_start
from storepulse.operators.kpis import avg_ticket, kpi_summary
from storepulse.operators.scorecard import scorecard
from storepulse.operators.pricing import REVENUE_TYPE, is_priced, line_revenue, with_prices

def _running():
    """Running window over a store's days within one year."""
    return Window.partitionBy("store_id", "year").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)


def _following():
    return Window.partitionBy("store_id", "year").orderBy("day")


def _dated(receipt_lines: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    cond = F.col("store_id").isNotNull() & F.col("date").isNotNull()
    if start is not None:
        cond = cond & (day_of("date") >= date_lit(start))
    if end is not None:
        cond = cond & (day_of("date") <= date_lit(end))
    return receipt_lines.where(cond).select(
        "sales_code", day_of("date").alias("day"), "store_id", "product_id", "quantity"
    )


def _key_counts(lines: DataFrame, key: str, name: str) -> DataFrame:
    """Per store and day, the distinct values of ``key``, and how many of them are new in the store's year."""
    in_year = Window.partitionBy("store_id", "year", key).orderBy("day")
    keyed = lines.where(F.col(key).isNotNull()).select("store_id", "day", F.year("day").alias("year"), key)
    previous = F.col("previous")
    return keyed.withColumn("previous", F.lag("day").over(in_year)).groupBy("store_id", "day").agg(
        F.count_if(previous.isNull() | (previous < F.col("day"))).alias(f"day_{name}"), F.count_if(previous.isNull()).alias(f"new_{name}")
    )


def store_day_facts(
    receipt_lines: DataFrame, products: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Per store and day with lines: day KPIs and year-to-date running KPIs.

    Columns: store_id, day, year, day_revenue, day_priced, day_products,
    day_sales, ytd_revenue, ytd_priced, ytd_products, ytd_sales.  With
    ``start``, it must be a 1 January so that the running sums are complete.

    Revenue is summed per store and day before any shuffle.  For the distinct products, and for the sales, the lines of
    one key in a store's year are put in order of their days, so that the first of each day, and of the year, is known
    from the line before it.  These counts are joined per store and day, and Spark leaves out those that a query doesn't use.
    """
    lines = _dated(receipt_lines, start, end)
    facts = with_prices(lines, products).groupBy("store_id", "day").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(REVENUE_TYPE).alias("day_revenue"), F.count_if(is_priced()).alias("day_priced")
    )
    for key, name in (("product_id", "products"), ("sales_code", "sales")):
        facts = facts.join(_key_counts(lines, key, name), ["store_id", "day"], "left")
    facts = facts.fillna(0, ["day_products", "new_products", "day_sales", "new_sales"]).withColumn("year", F.year("day"))
    return facts.select(
        "store_id", "day", "year", "day_revenue", "day_priced", "day_products", "day_sales",
        F.sum("day_revenue").over(_running()).cast(REVENUE_TYPE).alias("ytd_revenue"),
        F.sum("day_priced").over(_running()).alias("ytd_priced"),
        F.sum("new_products").over(_running()).alias("ytd_products"),
        F.sum("new_sales").over(_running()).alias("ytd_sales"),
    )


def _expand(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Turn change points into one row per report date they hold for, within [start, end]."""
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    valid_to = F.coalesce(F.date_sub(F.lead("day").over(_following()), 1), year_end)
    spans = facts.withColumn("_to", valid_to)
    lo = F.greatest(F.col("day"), date_lit(start))
    hi = F.least(F.col("_to"), date_lit(end))
    return (
        spans.where(lo <= hi)
        .withColumn("report_date", F.explode(F.sequence(lo, hi)))
        .drop("_to")
    )


def kpi_history(receipt_lines: DataFrame, products: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The per-store KPI rows of every report date in [start, end] (both periods).

    Each store-day fact yields, in one generator, its daily row (when the day
    is a report date with a priced line) and its year-to-date row for every
    report date it holds for (up to the store's next day with lines).
    """
    start, end = as_date(start), as_date(end)
    facts = store_day_facts(receipt_lines, products, year_start(start), end)
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    valid_to = F.coalesce(F.date_sub(F.lead("day").over(_following()), 1), year_end)
    lo = F.greatest(F.col("day"), date_lit(start))
    hi = F.least(F.col("_to"), date_lit(end))
    entry = "struct<report_date:date,period:string>"
    ytd_entries = F.when(
        (F.col("ytd_priced") > 0) & (lo <= hi),
        F.transform(F.sequence(lo, hi), lambda d: F.struct(d.alias("report_date"), F.lit("ytd").alias("period"))),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    daily_entry = F.when(
        (F.col("day_priced") > 0) & F.col("day").between(date_lit(start), date_lit(end)),
        F.array(F.struct(F.col("day").alias("report_date"), F.lit("daily").alias("period"))),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    rows = facts.withColumn("_to", valid_to).select(
        "*", F.explode(F.concat(daily_entry, ytd_entries)).alias("e")
    )
    is_daily = F.col("e.period") == "daily"
    revenue = F.when(is_daily, F.col("day_revenue")).otherwise(F.col("ytd_revenue"))
    sales = F.when(is_daily, F.col("day_sales")).otherwise(F.col("ytd_sales"))
    return rows.select(
        F.col("e.report_date").alias("report_date"),
        F.col("e.period").alias("period"),
        "store_id",
        revenue.alias("revenue"),
        F.when(is_daily, F.col("day_products")).otherwise(F.col("ytd_products")).alias("distinct_products"),
        sales.alias("distinct_sales"),
        avg_ticket(revenue, sales).alias("avg_ticket"),
    )


def ytd_running_revenue(receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """For each store and day with a priced line: the day's and the year-to-date revenue."""
    facts = store_day_facts(receipt_lines, products)
    return facts.where(F.col("day_priced") > 0).select(
        "store_id",
        F.col("day").alias("sale_date"),
        F.col("day_revenue").alias("day_revenue"),
        "ytd_revenue",
        F.col("ytd_products").alias("ytd_distinct_products"),
    )


def rank_history(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue rankings of listed stores per report date and period."""
    w = Window.partitionBy("report_date", "period").orderBy(F.desc("revenue"), F.asc("store_id"))
    return history.join(stores.select("store_id", "store_name"), "store_id").select(
        "report_date", "period", "store_id", "store_name", "revenue",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def best_worst_history(ranks: DataFrame) -> DataFrame:
    store = F.struct("store_id", "store_name", "revenue")
    return (
        ranks.groupBy("report_date", "period")
        .agg(F.min_by(store, "rank").alias("b"), F.max_by(store, "rank").alias("w"))
        .select(
            "report_date", "period",
            F.col("b.store_id").alias("best_store_id"), F.col("b.store_name").alias("best_store_name"),
            F.col("b.revenue").alias("best_revenue"),
            F.col("w.store_id").alias("worst_store_id"), F.col("w.store_name").alias("worst_store_name"),
            F.col("w.revenue").alias("worst_revenue"),
        )
    )


def target_hit_days(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Per store, period and KPI: report days met, missed and without data."""
    keys = ("report_date", "store_id")
    wide = kpi_summary(history, require_both=False, keys=keys)
    cards = scorecard(wide, targets, keys=keys)
    return cards.groupBy("store_id", "period", "kpi").agg(
        F.count_if(F.col("status") == "met").alias("met_days"),
        F.count_if(F.col("status") == "missed").alias("missed_days"),
        F.count_if(F.col("status") == "no_data").alias("no_data_days"),
    )


def target_streaks(history: DataFrame, daily_target: DataFrame) -> DataFrame:
    """Each store's longest run of consecutive days meeting the daily revenue target.

    Gaps and islands: among met days, ``day - row_number`` is constant along a
    run of consecutive days.  The window per store holds its met days only.
    """
    met = (
        history.where(F.col("period") == "daily")
        .join(F.broadcast(daily_target), "period")
        .where(F.col("revenue") >= F.col("target"))
        .select("store_id", F.col("report_date").alias("day"))
    )
    w = Window.partitionBy("store_id").orderBy("day")
    runs = (
        met.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
        .groupBy("store_id", "_grp")
        .agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"), F.count(F.lit(1)).alias("_n"))
    )
    best = runs.groupBy("store_id").agg(
        F.min_by(F.struct("streak_start", "streak_end", "_n"), F.struct(-F.col("_n"), F.col("streak_start"))).alias("b")
    )
    return best.select(
        "store_id",
        F.col("b._n").cast("int").alias("streak_days"),
        F.col("b.streak_start").alias("streak_start"),
        F.col("b.streak_end").alias("streak_end"),
    )


def weekday_counts(start: dt.date, end: dt.date) -> dict[int, int]:
    """Number of calendar days of each ISO weekday (1 = Monday) in [start, end]."""
    counts = {d: 0 for d in range(1, 8)}
    total = (end - start).days + 1
    full, rest = divmod(max(total, 0), 7)
    for d in counts:
        counts[d] = full
    for i in range(rest):
        counts[(start + dt.timedelta(days=i)).isoweekday()] += 1
    return counts


def iso_weekday(day: Column) -> Column:
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def weekday_revenue_profile(history: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Average daily revenue and sales per store and weekday over [start, end]."""
    start, end = as_date(start), as_date(end)
    counts = weekday_counts(start, end)
    daily = history.where(F.col("period") == "daily").select(
        "store_id", iso_weekday(F.col("report_date")).alias("weekday"), "revenue", "distinct_sales"
    )
    sums = daily.groupBy("store_id", "weekday").agg(
        F.sum("revenue").cast("double").alias("_rev"), F.sum("distinct_sales").alias("_sales")
    )
    store_ids = daily.select("store_id").distinct()
    grid = store_ids.select("store_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    days = F.element_at(F.array(*[F.lit(counts[d]) for d in range(1, 8)]), F.col("weekday"))
    return grid.join(sums, ["store_id", "weekday"], "left").select(
        "store_id",
        "weekday",
        days.cast("int").alias("days"),
        F.when(days > 0, F.coalesce(F.col("_rev"), F.lit(0.0)) / days).alias("avg_revenue"),
        F.when(days > 0, F.coalesce(F.col("_sales"), F.lit(0)).cast("double") / days).alias("avg_sales"),
    )


def revenue_anomaly_days(
    receipt_lines: DataFrame, products: DataFrame, start: DateLike, end: DateLike, threshold: float = 3.0
) -> DataFrame:
    """Store days whose revenue is far (|z| > threshold) from the store's usual level for that weekday."""
    start, end = as_date(start), as_date(end)
    first_day = (
        receipt_lines.where(F.col("store_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("store_id")
        .agg(F.min(day_of("date")).alias("_first"))
        .where(F.col("_first") <= date_lit(end))
    )
    calendar = first_day.select(
        "store_id", F.explode(F.sequence(F.greatest(F.col("_first"), date_lit(start)), date_lit(end))).alias("sale_date")
    )
    facts = store_day_facts(receipt_lines, products, start, end).where(F.col("day_priced") > 0).select(
        "store_id", F.col("day").alias("sale_date"), F.col("day_revenue").alias("_rev")
    )
    days = calendar.join(facts, ["store_id", "sale_date"], "left").select(
        "store_id", "sale_date", F.coalesce(F.col("_rev"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        iso_weekday(F.col("sale_date")).alias("_wd"),
    )
    group = Window.partitionBy("store_id", "_wd")
    stats = days.select(
        "*",
        F.avg(F.col("revenue").cast("double")).over(group).alias("mean"),
        F.stddev_samp(F.col("revenue").cast("double")).over(group).alias("stddev"),
        F.count(F.lit(1)).over(group).alias("_n"),
    )
    z = (F.col("revenue").cast("double") - F.col("mean")) / F.col("stddev")
    return (
        stats.where((F.col("_n") >= 8) & (F.col("stddev") > 0))
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > F.lit(float(threshold)))
        .select("store_id", "sale_date", "revenue", "mean", "stddev", "z")
    )


def known_from(cutoff_hours: int) -> Column:
    """The first report date whose report, made ``cutoff_hours`` after that day's end, knows a line."""
    shifted = F.col("loaded_at") - F.make_interval(hours=F.lit(24 + int(cutoff_hours)))
    return F.when(shifted == day_of(shifted).cast("timestamp_ntz"), day_of(shifted)).otherwise(F.date_add(day_of(shifted), 1))


def reported_history(
    receipt_lines: DataFrame, products: DataFrame, start: DateLike, end: DateLike, cutoff_hours: int = 6
) -> DataFrame:
    """The rows of :func:`kpi_history` as they were reported on each date, from the lines known then.

    A line reaches the year-to-date figures on the first report date that knows it, so it is counted as if it were sold
    on that date; one that no report of its year knows is left out.  The daily figures count only lines known on their own day.
    """
    day, known = day_of("date"), known_from(cutoff_hours)
    counted = F.greatest(day, known)
    in_year = receipt_lines.where(F.year(counted) == F.year(day)).withColumn("date", counted.cast("timestamp_ntz"))
    to_date = kpi_history(in_year, products, start, end).where(F.col("period") == "ytd")
    daily = kpi_history(receipt_lines.where(known <= day), products, start, end).where(F.col("period") == "daily")
    return to_date.unionByName(daily)


def late_line_restatement(
    receipt_lines: DataFrame, products: DataFrame, start: DateLike, end: DateLike, cutoff_hours: int = 6
) -> DataFrame:
    """How each store's revenue for report dates in [start, end] changes once late lines are counted.

    The report of date d is made at midnight after d plus ``cutoff_hours``; a
    line is known to the reports of dates from ``known_from`` on (the first
    report made after it arrived).  It is late for the daily report of its own
    day when that day is before ``known_from``, and for the year-to-date
    reports from its day up to the day before ``known_from`` in the same year.

    One scan: every line adds its revenue (and, when late, itself and its
    revenue as late) on its own day, and a late line takes itself back out on
    ``known_from``.  One aggregate per store and day, running sums per store
    and year, and one generator give the daily and year-to-date rows.
    """
    start, end = as_date(start), as_date(end)
    lines = receipt_lines.where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull()
        & day_of("date").between(date_lit(year_start(start)), date_lit(end))
    ).select("sales_code", day_of("date").alias("day"), "store_id", "product_id", "quantity",
             known_from(cutoff_hours).alias("known_from"))
    priced = with_prices(lines, products).select(
        "store_id", "day", "known_from", line_revenue().alias("rev"),
        (F.col("known_from") > F.col("day")).alias("late"),
    )
    money = REVENUE_TYPE
    on_day = F.struct(
        F.col("day").alias("event_day"),
        F.col("rev").cast(money).alias("cur"),
        F.col("late").cast("bigint").alias("late_plus"),
        F.when(F.col("late"), F.col("rev")).cast(money).alias("late_rev_plus"),
        F.col("late").cast("bigint").alias("net_late"),
        F.when(F.col("late"), F.col("rev")).cast(money).alias("net_late_rev"),
    )
    taken_back = F.when(
        F.col("late") & (F.year("known_from") == F.year("day")),
        F.struct(
            F.col("known_from").alias("event_day"),
            F.lit(None).cast(money).alias("cur"),
            F.lit(0).cast("bigint").alias("late_plus"),
            F.lit(None).cast(money).alias("late_rev_plus"),
            F.lit(-1).cast("bigint").alias("net_late"),
            (-F.col("rev")).cast(money).alias("net_late_rev"),
        ),
    )
    events = (
        priced.select("store_id", F.explode(F.array(on_day, taken_back)).alias("e"))
        .where(F.col("e").isNotNull())
        .groupBy("store_id", F.col("e.event_day").alias("day"))
        .agg(
            F.sum("e.cur").alias("cur"),
            F.sum("e.late_plus").alias("late_plus"),
            F.sum("e.late_rev_plus").alias("late_rev_plus"),
            F.sum("e.net_late").alias("net_late"),
            F.sum("e.net_late_rev").alias("net_late_rev"),
        )
        .withColumn("year", F.year("day"))
    )
    zero = F.lit(0)
    running = events.select(
        "*",
        F.sum(F.coalesce(F.col("cur"), zero)).over(_running()).alias("cur_run"),
        F.sum("net_late").over(_running()).alias("late_run"),
        F.sum(F.coalesce(F.col("net_late_rev"), zero)).over(_running()).alias("late_rev_run"),
        F.coalesce(F.date_sub(F.lead("day").over(_following()), 1),
                   F.make_date(F.col("year"), F.lit(12), F.lit(31))).alias("_to"),
    )
    entry = "struct<report_date:date,period:string>"
    lo = F.greatest(F.col("day"), date_lit(start))
    hi = F.least(F.col("_to"), date_lit(end))
    daily_entry = F.when(
        (F.col("late_plus") > 0) & F.col("day").between(date_lit(start), date_lit(end)),
        F.array(F.struct(F.col("day").alias("report_date"), F.lit("daily").alias("period"))),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    ytd_entries = F.when(
        (F.col("late_run") > 0) & (lo <= hi),
        F.transform(F.sequence(lo, hi), lambda d: F.struct(d.alias("report_date"), F.lit("ytd").alias("period"))),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    rows = running.select("*", F.explode(F.concat(daily_entry, ytd_entries)).alias("x"))
    is_daily = F.col("x.period") == "daily"
    current = F.when(is_daily, F.coalesce(F.col("cur"), zero)).otherwise(F.col("cur_run"))
    late_rev = F.when(is_daily, F.coalesce(F.col("late_rev_plus"), zero)).otherwise(F.col("late_rev_run"))
    return rows.select(
        F.col("x.report_date").alias("report_date"),
        F.col("x.period").alias("period"),
        "store_id",
        (current - late_rev).cast(REVENUE_TYPE).alias("reported_revenue"),
        current.cast(REVENUE_TYPE).alias("current_revenue"),
        F.when(is_daily, F.col("late_plus")).otherwise(F.col("late_run")).alias("late_lines"),
    )


# Reference statements: each report date is evaluated by brute force over its own window.
KPI_HISTORY_BACKFILL_SQL = """
WITH dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM range(DATE '${from_date}', DATE '${to_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
lines AS (
  SELECT CAST(date AS DATE) AS d, store_id, product_id, sales_code, quantity FROM receipt_lines
  WHERE store_id IS NOT NULL AND date IS NOT NULL
    AND CAST(date AS DATE) BETWEEN make_date(year(DATE '${from_date}'), 1, 1) AND DATE '${to_date}'),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id),
priced AS (
  SELECT l.*, l.quantity * p.price AS rev, p.product_id IS NOT NULL AS matched
  FROM lines l LEFT JOIN p ON l.product_id = p.product_id),
tagged AS (
  SELECT dates.report_date, 'ytd' AS period, priced.* FROM dates JOIN priced
    ON priced.d BETWEEN make_date(year(dates.report_date), 1, 1) AND dates.report_date
  UNION ALL
  SELECT dates.report_date, 'daily' AS period, priced.* FROM dates JOIN priced ON priced.d = dates.report_date),
agg AS (
  SELECT report_date, period, store_id, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue,
         count(DISTINCT product_id) AS distinct_products, count(DISTINCT sales_code) AS distinct_sales
  FROM tagged GROUP BY report_date, period, store_id HAVING bool_or(matched))
SELECT report_date, period, store_id, revenue, distinct_products, distinct_sales,
       CAST(revenue AS DOUBLE) / nullif(distinct_sales, 0) AS avg_ticket
FROM agg
"""

YTD_RUNNING_REVENUE_SQL = """
WITH lines AS (
  SELECT CAST(date AS DATE) AS d, store_id, product_id, quantity FROM receipt_lines
  WHERE store_id IS NOT NULL AND date IS NOT NULL),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id),
priced AS (SELECT l.*, l.quantity * p.price AS rev, p.product_id IS NOT NULL AS matched
           FROM lines l LEFT JOIN p ON l.product_id = p.product_id),
days AS (SELECT store_id, d, CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS day_revenue
         FROM priced GROUP BY store_id, d HAVING bool_or(matched)),
firsts AS (SELECT store_id, year(d) AS y, product_id, min(d) AS first_d FROM lines
           WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT days.store_id, days.d AS sale_date, days.day_revenue,
       (SELECT CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) FROM priced x
         WHERE x.store_id = days.store_id AND x.d BETWEEN make_date(year(days.d), 1, 1) AND days.d) AS ytd_revenue,
       (SELECT count(*) FROM firsts f
         WHERE f.store_id = days.store_id AND f.y = year(days.d) AND f.first_d <= days.d) AS ytd_distinct_products
FROM days
"""

DAILY_RANK_HISTORY_SQL = """
WITH h AS (${kpi_history})
SELECT h.report_date, h.period, h.store_id, s.store_name, h.revenue,
       CAST(row_number() OVER (PARTITION BY h.report_date, h.period ORDER BY h.revenue DESC, h.store_id) AS INTEGER)
         AS rank
FROM h JOIN stores s ON h.store_id = s.store_id
"""

BEST_WORST_HISTORY_SQL = """
WITH r AS (${rank_history}),
n AS (SELECT report_date, period, max(rank) AS last FROM r GROUP BY report_date, period)
SELECT n.report_date, n.period, b.store_id AS best_store_id, b.store_name AS best_store_name,
       b.revenue AS best_revenue, w.store_id AS worst_store_id, w.store_name AS worst_store_name,
       w.revenue AS worst_revenue
FROM n JOIN r b ON b.report_date = n.report_date AND b.period = n.period AND b.rank = 1
JOIN r w ON w.report_date = n.report_date AND w.period = n.period AND w.rank = n.last
"""

TARGET_HIT_DAYS_SQL = """
WITH h AS (${kpi_history}),
keys AS (SELECT DISTINCT report_date, store_id FROM h),
defs(period, kpi) AS (VALUES ('daily', 'revenue'), ('daily', 'distinct_products'), ('daily', 'avg_ticket'),
                             ('ytd', 'revenue'), ('ytd', 'distinct_products'), ('ytd', 'avg_ticket')),
t AS (SELECT period, kpi, min(target) AS target FROM targets GROUP BY period, kpi),
v AS (
  SELECT k.report_date, k.store_id, d.period, d.kpi,
         CASE d.kpi WHEN 'revenue' THEN CAST(h.revenue AS DOUBLE)
                    WHEN 'distinct_products' THEN CAST(h.distinct_products AS DOUBLE)
                    ELSE h.avg_ticket END AS value
  FROM keys k CROSS JOIN defs d
  LEFT JOIN h ON h.report_date = k.report_date AND h.store_id = k.store_id AND h.period = d.period),
s AS (SELECT v.*, CASE WHEN v.value IS NULL THEN 'no_data' WHEN v.value >= t.target THEN 'met' ELSE 'missed' END AS status
      FROM v LEFT JOIN t ON v.period = t.period AND v.kpi = t.kpi)
SELECT store_id, period, kpi, count(*) FILTER (WHERE status = 'met') AS met_days,
       count(*) FILTER (WHERE status = 'missed') AS missed_days,
       count(*) FILTER (WHERE status = 'no_data') AS no_data_days
FROM s GROUP BY store_id, period, kpi
"""

TARGET_STREAKS_SQL = """
WITH h AS (${kpi_history}),
t AS (SELECT min(target) AS target FROM targets WHERE period = 'daily' AND kpi = 'revenue'),
met AS (SELECT h.store_id, h.report_date AS d FROM h, t WHERE h.period = 'daily' AND h.revenue >= t.target),
g AS (SELECT store_id, d, d - CAST(row_number() OVER (PARTITION BY store_id ORDER BY d) AS INTEGER) AS grp FROM met),
runs AS (SELECT store_id, min(d) AS streak_start, max(d) AS streak_end, count(*) AS n FROM g GROUP BY store_id, grp),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, streak_start) AS rn FROM runs)
SELECT store_id, CAST(n AS INTEGER) AS streak_days, streak_start, streak_end FROM ranked WHERE rn = 1
"""

WEEKDAY_REVENUE_PROFILE_SQL = """
WITH h AS (SELECT * FROM (${kpi_history}) WHERE period = 'daily'),
dates AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '${from_date}', DATE '${to_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
wd AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(count(*) AS INTEGER) AS days FROM dates GROUP BY 1),
st AS (SELECT DISTINCT store_id FROM h),
sums AS (SELECT store_id, CAST(isodow(report_date) AS INTEGER) AS weekday, sum(revenue) AS rev, sum(distinct_sales) AS sales
         FROM h GROUP BY 1, 2)
SELECT st.store_id, wd.weekday, wd.days,
       CAST(coalesce(sums.rev, 0) AS DOUBLE) / wd.days AS avg_revenue,
       CAST(coalesce(sums.sales, 0) AS DOUBLE) / wd.days AS avg_sales
FROM st CROSS JOIN wd LEFT JOIN sums ON sums.store_id = st.store_id AND sums.weekday = wd.weekday
"""

REVENUE_ANOMALY_DAYS_SQL = """
WITH h AS (SELECT * FROM (${kpi_history}) WHERE period = 'daily'),
firsts AS (SELECT store_id, min(CAST(date AS DATE)) AS first_d FROM receipt_lines
           WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id),
dates AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '${from_date}', DATE '${to_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
grid AS (SELECT f.store_id, dates.d FROM firsts f JOIN dates ON dates.d >= f.first_d),
v AS (SELECT grid.store_id, grid.d AS sale_date, CAST(coalesce(h.revenue, 0) AS DECIMAL(38,2)) AS revenue,
             isodow(grid.d) AS wd
      FROM grid LEFT JOIN h ON h.store_id = grid.store_id AND h.report_date = grid.d),
s AS (SELECT *, avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY store_id, wd) AS mean,
             stddev_samp(CAST(revenue AS DOUBLE)) OVER (PARTITION BY store_id, wd) AS stddev,
             count(*) OVER (PARTITION BY store_id, wd) AS n FROM v)
SELECT store_id, sale_date, revenue, mean, stddev, (CAST(revenue AS DOUBLE) - mean) / stddev AS z
FROM s WHERE n >= 8 AND stddev > 0 AND abs((CAST(revenue AS DOUBLE) - mean) / stddev) > ${threshold}
"""

LATE_LINE_RESTATEMENT_SQL = """
WITH dates AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM range(DATE '${from_date}', DATE '${to_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
lines AS (
  SELECT CAST(date AS DATE) AS d, store_id, product_id, quantity, loaded_at FROM receipt_lines
  WHERE store_id IS NOT NULL AND date IS NOT NULL
    AND CAST(date AS DATE) BETWEEN make_date(year(DATE '${from_date}'), 1, 1) AND DATE '${to_date}'),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id),
priced AS (SELECT l.*, l.quantity * p.price AS rev FROM lines l LEFT JOIN p ON l.product_id = p.product_id),
tagged AS (
  SELECT dates.report_date, 'ytd' AS period, priced.* FROM dates JOIN priced
    ON priced.d BETWEEN make_date(year(dates.report_date), 1, 1) AND dates.report_date
  UNION ALL
  SELECT dates.report_date, 'daily' AS period, priced.* FROM dates JOIN priced ON priced.d = dates.report_date),
k AS (
  SELECT *, loaded_at <= CAST(report_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL ${cutoff_hours} HOUR AS known
  FROM tagged),
agg AS (
  SELECT report_date, period, store_id,
         CAST(coalesce(sum(rev) FILTER (WHERE known), 0) AS DECIMAL(38,2)) AS reported_revenue,
         CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS current_revenue,
         count(*) FILTER (WHERE NOT known) AS late_lines
  FROM k GROUP BY report_date, period, store_id)
SELECT * FROM agg WHERE reported_revenue <> current_revenue OR late_lines > 0
"""
