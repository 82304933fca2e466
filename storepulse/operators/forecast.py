"""Revenue forecasts from the sales history.

Daily revenue is forecast per store as a recent level times a weekday factor:
the level is the store's mean daily revenue over the last weeks, and each
weekday's factor is its share of revenue over a longer history relative to an
even split.  Both are aggregates over per-store-day facts, so the model is
fitted for all stores at once, with no per-store loop.

Target attainment is estimated with the same daily facts: the rest of the
year's revenue is the sum of independent days with the store's year-to-date
daily mean and variance, approximately normal by the central limit theorem.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date, date_lit, days_in_year, year_start
from storepulse.operators.history import iso_weekday, store_day_facts
from storepulse.operators.scorecard import target_table


def _daily_grid(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every store with a line in [start, end] times every day of it, revenue 0 when silent."""
    stores = facts.where(F.col("day").between(date_lit(start), date_lit(end))).select("store_id").distinct()
    grid = stores.select("store_id", F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day"))
    revenue = facts.select("store_id", "day", F.col("day_revenue").cast("double").alias("revenue"))
    return grid.join(revenue, ["store_id", "day"], "left").select(
        "store_id", "day", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        iso_weekday(F.col("day")).alias("weekday"),
    )


def daily_revenue_forecast(
    receipt_lines: DataFrame,
    products: DataFrame,
    as_of: DateLike,
    horizon_days: int = 28,
    level_weeks: int = 8,
    season_weeks: int = 52,
) -> DataFrame:
    """Forecast revenue per store for each of the ``horizon_days`` days after ``as_of``."""
    as_of = as_date(as_of)
    season_start = as_of - dt.timedelta(weeks=season_weeks) + dt.timedelta(days=1)
    level_start = as_of - dt.timedelta(weeks=level_weeks) + dt.timedelta(days=1)
    facts = store_day_facts(receipt_lines, products, year_start(season_start), as_of)
    grid = _daily_grid(facts, season_start, as_of)
    season = grid.groupBy("store_id", "weekday").agg(F.avg("revenue").alias("_wd_mean"))
    overall = grid.groupBy("store_id").agg(F.avg("revenue").alias("_mean"))
    level = grid.where(F.col("day") >= date_lit(level_start)).groupBy("store_id").agg(F.avg("revenue").alias("level"))
    factors = season.join(overall, "store_id").select(
        "store_id", "weekday",
        F.when(F.col("_mean") != 0, F.col("_wd_mean") / F.col("_mean")).otherwise(F.lit(1.0)).alias("factor"),
    )
    days = level.select(
        "store_id", "level",
        F.explode(F.sequence(F.date_add(date_lit(as_of), 1), F.date_add(date_lit(as_of), horizon_days)))
        .alias("forecast_date"),
    ).withColumn("weekday", iso_weekday(F.col("forecast_date")))
    return days.join(factors, ["store_id", "weekday"], "left").select(
        "store_id", "forecast_date", "weekday",
        (F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0))).alias("forecast_revenue"),
    )


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function (Abramowitz-Stegun 7.1.26, error below 1e-7)."""
    x = F.abs(z) / F.lit(2 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (F.lit(1.421413741)
           + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    erf = F.lit(1.0) - poly * F.exp(-x * x)
    return F.when(z >= 0, (F.lit(1.0) + erf) / 2).otherwise((F.lit(1.0) - erf) / 2)


def target_attainment_forecast(
    receipt_lines: DataFrame, products: DataFrame, targets: DataFrame, as_of: DateLike
) -> DataFrame:
    """Probability per store that year-end revenue reaches the annual revenue target."""
    as_of = as_date(as_of)
    start = year_start(as_of)
    elapsed = (as_of - start).days + 1
    remaining = days_in_year(as_of.year) - elapsed
    facts = store_day_facts(receipt_lines, products, start, as_of)
    grid = _daily_grid(facts, start, as_of)
    stats = grid.groupBy("store_id").agg(
        F.sum("revenue").alias("revenue_ytd"),
        F.avg("revenue").alias("daily_mean"),
        F.coalesce(F.stddev_samp("revenue"), F.lit(0.0)).alias("daily_stddev"),
    )
    target = target_table(targets).where((F.col("period") == "ytd") & (F.col("kpi") == "revenue")).select(
        F.col("target").cast("double").alias("target"), F.lit(1).alias("_one")
    )
    expected = F.col("revenue_ytd") + F.lit(float(remaining)) * F.col("daily_mean")
    spread = F.sqrt(F.lit(float(remaining))) * F.col("daily_stddev")
    z = (expected - F.col("target")) / spread
    probability = (
        F.when(spread > 0, normal_cdf(z))
        .when(expected >= F.col("target"), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return (
        stats.withColumn("_one", F.lit(1))
        .join(F.broadcast(target), "_one")
        .select(
            "store_id", "revenue_ytd", "daily_mean", "daily_stddev",
            expected.alias("expected_revenue"), "target", probability.alias("probability"),
        )
    )
