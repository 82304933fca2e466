"""Year-to-date pace against the annual target, and year-on-year comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date, days_in_year, same_day_last_year, year_start
from storepulse.operators.kpis import kpi_aggregate
from storepulse.operators.pricing import REVENUE_TYPE, with_prices
from storepulse.operators.scorecard import target_table
from storepulse.functions.dates import date_lit, day_of


def ytd_target_pace(kpis: DataFrame, targets: DataFrame, as_of: DateLike) -> DataFrame:
    """Whether each store's year-to-date revenue runs at the annual target's pace."""
    as_of = as_date(as_of)
    elapsed = as_of.timetuple().tm_yday
    year_days = days_in_year(as_of.year)
    run_rate = F.col("revenue").cast("double") * F.lit(year_days) / F.lit(elapsed)
    ytd = kpis.where(F.col("period") == "ytd").select(
        "period",
        "store_id",
        F.col("revenue").alias("revenue_ytd"),
        F.lit(elapsed).alias("elapsed_days"),
        F.lit(year_days).alias("year_days"),
        run_rate.alias("run_rate"),
    )
    target = target_table(targets).where(F.col("kpi") == "revenue").select("period", "target")
    return ytd.join(F.broadcast(target), "period", "left").select(
        "store_id",
        "revenue_ytd",
        "elapsed_days",
        "year_days",
        "run_rate",
        "target",
        (F.col("run_rate") / F.col("target").cast("double")).alias("pace"),
        (F.col("run_rate") >= F.col("target")).alias("on_pace"),
    )


def windowed_kpis(receipt_lines: DataFrame, products: DataFrame, windows: dict[str, tuple]) -> DataFrame:
    """KPIs per ``label`` and store for several named date windows in one scan.

    ``windows`` maps a label to (first_day, last_day).  A line is emitted once
    per window containing its day; the scan reads only the union of windows.
    """
    starts = [as_date(s) for s, _ in windows.values()]
    ends = [as_date(e) for _, e in windows.values()]
    day = day_of("date")
    in_any = None
    for s, e in zip(starts, ends):
        cond = day.between(date_lit(s), date_lit(e))
        in_any = cond if in_any is None else (in_any | cond)
    lines = receipt_lines.where(F.col("store_id").isNotNull() & in_any).select(
        "sales_code", day.alias("sale_date"), "store_id", "product_id", "quantity"
    )
    labels = F.array(*[
        F.when(F.col("sale_date").between(date_lit(s), date_lit(e)), F.lit(label))
        for label, (s, e) in zip(windows, zip(starts, ends))
    ])
    tagged = (
        with_prices(lines, products)
        .withColumn("label", F.explode(labels))
        .where(F.col("label").isNotNull())
    )
    return kpi_aggregate(tagged, ["label", "store_id"])


def prior_year_kpis(receipt_lines: DataFrame, products: DataFrame, as_of: DateLike) -> DataFrame:
    """Each store's KPIs for ``as_of`` beside the same day a year earlier."""
    as_of = as_date(as_of)
    prior = same_day_last_year(as_of)
    k = windowed_kpis(
        receipt_lines,
        products,
        {
            "daily/now": (as_of, as_of),
            "ytd/now": (year_start(as_of), as_of),
            "daily/prior": (prior, prior),
            "ytd/prior": (year_start(prior), prior),
        },
    )
    k = k.withColumn("period", F.split_part("label", F.lit("/"), F.lit(1))).withColumn(
        "is_now", F.split_part("label", F.lit("/"), F.lit(2)) == "now"
    )

    def pick(col: str, now: bool):
        return F.max(F.when(F.col("is_now") == F.lit(now), F.col(col)))

    wide = k.groupBy("period", "store_id").agg(
        pick("revenue", True).alias("revenue"),
        pick("revenue", False).alias("revenue_prior"),
        pick("distinct_products", True).alias("distinct_products"),
        pick("distinct_products", False).alias("distinct_products_prior"),
        pick("avg_ticket", True).alias("avg_ticket"),
        pick("avg_ticket", False).alias("avg_ticket_prior"),
    )
    change = (
        F.coalesce(F.col("revenue"), F.lit(0)) - F.coalesce(F.col("revenue_prior"), F.lit(0))
    ).cast(REVENUE_TYPE)
    return wide.select(
        "period", "store_id", "revenue", "revenue_prior", change.alias("revenue_change"),
        "distinct_products", "distinct_products_prior", "avg_ticket", "avg_ticket_prior",
    )


YTD_TARGET_PACE_SQL = """
WITH k AS (${period_kpis}),
t AS (SELECT min(target) AS target FROM targets WHERE period = 'ytd' AND kpi = 'revenue'),
y AS (SELECT store_id, revenue AS revenue_ytd,
             CAST(dayofyear(DATE '${as_of}') AS INTEGER) AS elapsed_days,
             CAST(dayofyear(make_date(year(DATE '${as_of}'), 12, 31)) AS INTEGER) AS year_days
      FROM k WHERE period = 'ytd')
SELECT y.store_id, y.revenue_ytd, y.elapsed_days, y.year_days,
       CAST(y.revenue_ytd AS DOUBLE) * y.year_days / y.elapsed_days AS run_rate, t.target,
       (CAST(y.revenue_ytd AS DOUBLE) * y.year_days / y.elapsed_days) / CAST(t.target AS DOUBLE) AS pace,
       CAST(y.revenue_ytd AS DOUBLE) * y.year_days / y.elapsed_days >= t.target AS on_pace
FROM y, t
"""

PRIOR_YEAR_KPIS_SQL = """
WITH now AS (${period_kpis}),
prior AS (${prior_period_kpis})
SELECT coalesce(n.period, p.period) AS period, coalesce(n.store_id, p.store_id) AS store_id,
       n.revenue, p.revenue AS revenue_prior,
       CAST(coalesce(n.revenue, 0) - coalesce(p.revenue, 0) AS DECIMAL(38,2)) AS revenue_change,
       n.distinct_products, p.distinct_products AS distinct_products_prior,
       n.avg_ticket, p.avg_ticket AS avg_ticket_prior
FROM now n FULL OUTER JOIN prior p ON n.period = p.period AND n.store_id = p.store_id
"""


def revenue_trend_projection(
    receipt_lines: DataFrame, products: DataFrame, targets: DataFrame, as_of: DateLike
) -> DataFrame:
    """Year-end revenue projected from a least-squares line through daily revenue.

    With y(t) the revenue of the t-th day of the year (0 on days without
    sales) for t = 1..T, the fit needs only per-store sums of y and t*y, which
    one aggregate over the year-to-date lines provides; the sums over t are
    closed forms.
    """
    as_of = as_date(as_of)
    t_now = as_of.timetuple().tm_yday
    if t_now < 2:
        raise ValueError("a trend needs at least two days of the year")
    n_year = days_in_year(as_of.year)
    s_t = t_now * (t_now + 1) / 2.0
    s_tt = t_now * (t_now + 1) * (2 * t_now + 1) / 6.0
    rest_days = n_year - t_now
    rest_t = (n_year * (n_year + 1) - t_now * (t_now + 1)) / 2.0
    lines = receipt_lines.where(
        F.col("store_id").isNotNull() & day_of("date").between(date_lit(year_start(as_of)), date_lit(as_of))
    ).select("store_id", "product_id", "quantity", F.dayofyear(day_of("date")).alias("t"))
    priced = with_prices(lines, products)
    rev = F.col("quantity") * F.col("price_total")
    sums = priced.groupBy("store_id").agg(
        F.count_if(F.col("copies").isNotNull()).alias("_priced"),
        F.coalesce(F.sum(rev), F.lit(0)).cast(REVENUE_TYPE).alias("_sy"),
        F.coalesce(F.sum(rev * F.col("t")), F.lit(0)).alias("_sty"),
    ).where(F.col("_priced") > 0)
    n = float(t_now)
    sy = F.col("_sy").cast("double")
    sty = F.col("_sty").cast("double")
    slope = (F.lit(n) * sty - F.lit(s_t) * sy) / F.lit(n * s_tt - s_t * s_t)
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (sy - F.col("slope") * F.lit(s_t)) / F.lit(n)
    )
    projected = sy + F.lit(float(rest_days)) * F.col("intercept") + F.col("slope") * F.lit(rest_t)
    target = target_table(targets).where((F.col("period") == "ytd") & (F.col("kpi") == "revenue")).select(
        F.col("target")
    ).withColumn("_one", F.lit(1))
    return (
        fitted.withColumn("projected_revenue", projected)
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(target), "_one", "left")
        .select(
            "store_id", "slope", "intercept", "projected_revenue",
            (F.col("projected_revenue") >= F.col("target")).alias("projected_met"),
        )
    )


REVENUE_TREND_PROJECTION_SQL = """
WITH l AS (
  SELECT store_id, dayofyear(CAST(date AS DATE)) AS t, quantity, product_id FROM receipt_lines
  WHERE store_id IS NOT NULL AND date IS NOT NULL
    AND CAST(date AS DATE) BETWEEN DATE '${year_start}' AND DATE '${as_of}'),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id),
d AS (SELECT l.store_id, l.t, sum(l.quantity * p.price) AS y, count(p.product_id) AS priced
      FROM l LEFT JOIN p ON l.product_id = p.product_id GROUP BY l.store_id, l.t),
s AS (SELECT store_id, CAST(coalesce(sum(y), 0) AS DOUBLE) AS sy, CAST(coalesce(sum(y * t), 0) AS DOUBLE) AS sty
      FROM d GROUP BY store_id HAVING sum(priced) > 0),
c AS (SELECT CAST(dayofyear(DATE '${as_of}') AS DOUBLE) AS n,
             CAST(dayofyear(make_date(year(DATE '${as_of}'), 12, 31)) AS DOUBLE) AS ny),
f AS (
  SELECT s.store_id, (c.n * s.sty - (c.n * (c.n + 1) / 2) * s.sy)
           / (c.n * (c.n * (c.n + 1) * (2 * c.n + 1) / 6) - (c.n * (c.n + 1) / 2) * (c.n * (c.n + 1) / 2)) AS slope,
         s.sy, c.n, c.ny FROM s, c),
g AS (SELECT store_id, slope, (sy - slope * (n * (n + 1) / 2)) / n AS intercept, sy, n, ny FROM f),
t AS (SELECT min(target) AS target FROM targets WHERE period = 'ytd' AND kpi = 'revenue')
SELECT store_id, slope, intercept,
       sy + (ny - n) * intercept + slope * ((ny * (ny + 1) - n * (n + 1)) / 2) AS projected_revenue,
       sy + (ny - n) * intercept + slope * ((ny * (ny + 1) - n * (n + 1)) / 2) >= t.target AS projected_met
FROM g, t
"""


def store_target_gap(kpis: DataFrame, targets: DataFrame, as_of: DateLike) -> DataFrame:
    """What each store must sell per remaining day of the year to reach its annual revenue target.

    ``required_daily_revenue`` is the revenue still missing spread over the
    days left (0 once the target is reached; null on the last day of the
    year); ``daily_average`` is the year-to-date revenue per elapsed day.
    """
    as_of = as_date(as_of)
    elapsed = as_of.timetuple().tm_yday
    remaining = days_in_year(as_of.year) - elapsed
    target = target_table(targets).where(F.col("kpi") == "revenue").select("period", "target")
    ytd = kpis.where(F.col("period") == "ytd").select("period", "store_id", "revenue")
    missing = F.greatest(F.col("target") - F.col("revenue"), F.lit(0)).cast(REVENUE_TYPE)
    return ytd.join(F.broadcast(target), "period", "left").select(
        "store_id",
        F.col("revenue").alias("revenue_ytd"),
        "target",
        missing.alias("missing_revenue"),
        F.lit(remaining).alias("remaining_days"),
        (F.col("revenue").cast("double") / F.lit(float(elapsed))).alias("daily_average"),
        (F.when(F.lit(remaining) > 0, missing.cast("double") / F.lit(float(remaining)))).alias(
            "required_daily_revenue"
        ),
    )


STORE_TARGET_GAP_SQL = """
WITH k AS (${period_kpis}),
t AS (SELECT min(target) AS target FROM targets WHERE period = 'ytd' AND kpi = 'revenue'),
c AS (SELECT dayofyear(DATE '${as_of}') AS elapsed,
             dayofyear(make_date(year(DATE '${as_of}'), 12, 31)) - dayofyear(DATE '${as_of}') AS remaining)
SELECT k.store_id, k.revenue AS revenue_ytd, t.target,
       CAST(greatest(t.target - k.revenue, 0) AS DECIMAL(38,2)) AS missing_revenue,
       CAST(c.remaining AS INTEGER) AS remaining_days,
       CAST(k.revenue AS DOUBLE) / c.elapsed AS daily_average,
       CASE WHEN c.remaining > 0 THEN CAST(greatest(t.target - k.revenue, 0) AS DOUBLE) / c.remaining END
         AS required_daily_revenue
FROM k, t, c WHERE k.period = 'ytd'
"""
