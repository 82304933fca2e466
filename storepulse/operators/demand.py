"""Weekly demand of each product in each store, most of which sell only now and then.

A single product's own history in one store is too short to tell its demand.  So the rate seen there is
drawn towards what the store's size and the product's share of all sales suggest, and more so the less history
there is.  How strongly is chosen for all stores and products at once, by forecasting the latest weeks from the
earlier ones.  The season comes from the whole chain's sales a year earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date, date_lit, day_between, day_of

HALF_LIFE = 26  # weeks after which a sale counts half
HISTORY_WEEKS = 60
TRIAL_WEEKS = 4  # latest weeks that are forecast to choose the strength
STRENGTHS = (1, 2, 4, 8, 16, 32, 64, 128)  # weeks of history that the expected rate is worth


def weekly_units(receipt_lines: DataFrame, as_of: DateLike) -> DataFrame:
    """Units per store, product and week, returns taken off; week 0 ends on ``as_of``, 1 is the one before."""
    as_of = as_date(as_of)
    lines = receipt_lines.where(day_between("date", as_of - dt.timedelta(weeks=HISTORY_WEEKS, days=-1), as_of))
    week = F.floor(F.datediff(date_lit(as_of), day_of("date")) / 7).cast("int").alias("week")
    return lines.dropna(subset=["store_id", "product_id"]).groupBy("store_id", "product_id", week).agg(F.sum("quantity").alias("units"))


def demand_rates(weekly: DataFrame, before: int = 0) -> DataFrame:
    """Per store and product that sold: weighted ``units`` and ``weeks`` of its own, and the ``expected`` units a week.

    Weeks later than ``before`` are left out.
    """
    weight = F.pow(F.lit(0.5), (F.col("week") - before) / HALF_LIFE)
    past = weekly.where(F.col("week") >= before)
    own = past.groupBy("store_id", "product_id").agg(F.sum(F.col("units") * weight).alias("units"), F.max("week").alias("oldest"))
    decay = 0.5 ** (1 / HALF_LIFE)
    # The weights of all weeks since the store's first sale.
    weeks = (1 - F.pow(F.lit(decay), F.max("oldest") - before + 1)) / (1 - decay)
    stores = own.groupBy("store_id").agg(F.sum("units").alias("store_units"), weeks.alias("weeks"))
    products = own.groupBy("product_id").agg(F.sum("units").alias("product_units"))
    total = own.agg(F.sum("units").alias("all_units"))
    rates = own.join(stores, "store_id").join(products, "product_id").crossJoin(F.broadcast(total))  # a single row
    expected = F.try_divide(F.col("store_units") * F.col("product_units"), F.col("weeks") * F.col("all_units"))
    return rates.select("store_id", "product_id", "units", "weeks", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("expected"))


def drawn_rate(strength: float) -> Column:
    return F.greatest((F.col("units") + strength * F.col("expected")) / (F.col("weeks") + strength), F.lit(0.0))


def fitted_strength(weekly: DataFrame) -> int:
    """The strength that forecasts the latest weeks with the least squared error."""
    latest = weekly.where(F.col("week") < TRIAL_WEEKS).groupBy("store_id", "product_id").agg((F.sum("units") / TRIAL_WEEKS).alias("sold"))
    trial = demand_rates(weekly, TRIAL_WEEKS).join(latest, ["store_id", "product_id"], "left").fillna(0.0, ["sold"])
    errors = trial.agg(*[F.avg(F.pow(drawn_rate(s) - F.col("sold"), F.lit(2))).alias(str(s)) for s in STRENGTHS]).first()
    return min(STRENGTHS, key=lambda s: (errors[str(s)] is None, errors[str(s)]))


def season_factors(weekly: DataFrame, weeks: int) -> list[float]:
    """For each coming week, the chain's expected sales over its weighted average; 1 without sales a year earlier."""
    recent, year = F.col("week").between(0, 7), F.col("week").between(52, 59)
    weight = F.when(F.col("week") < 52, F.pow(F.lit(0.5), F.col("week") / HALF_LIFE))
    total = weekly.groupBy("week").agg(F.sum("units").alias("units")).agg(
        F.avg(F.when(recent, F.col("units"))).alias("recent"), F.avg(F.when(year, F.col("units"))).alias("year"),
        (F.sum(F.col("units") * weight) / F.sum(weight)).alias("usual"),
        *[F.sum(F.when(F.col("week") == 52 - h, F.col("units"))).alias(f"week{h}") for h in range(1, weeks + 1)],
    ).first()
    known = all(total[name] and total[name] > 0 for name in ("recent", "year", "usual"))
    level = float(total["recent"]) / total["usual"] if known else 1.0
    return [level * max(float(total[f"week{h}"] or 0), 0.0) / total["year"] if known else 1.0 for h in range(1, weeks + 1)]


def product_demand_forecast(receipt_lines: DataFrame, as_of: DateLike, weeks: int = 4) -> DataFrame:
    """Expected units of each product in each store for the ``weeks`` after ``as_of``.

    One row per week and pair of store and product that sold in the last 60 weeks: ``store_id, product_id,
    week_start, units``.  Lines without store, product or date don't count.
    """
    as_of = as_date(as_of)
    weekly = weekly_units(receipt_lines, as_of)
    rate, factors = drawn_rate(fitted_strength(weekly)), season_factors(weekly, weeks)
    coming = F.inline(F.array(*[F.struct(F.lit(as_of + dt.timedelta(days=7 * h + 1)).alias("week_start"), F.lit(f).alias("factor")) for h, f in enumerate(factors)]))
    rates = demand_rates(weekly).select("store_id", "product_id", rate.alias("rate"), coming)
    return rates.select("store_id", "product_id", "week_start", (F.col("rate") * F.col("factor")).alias("units"))
