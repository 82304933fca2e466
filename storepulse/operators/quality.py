"""Input checks: the data problems that silently change the reports.

Each check is a plain aggregate over the raw tables.  Ids compare exactly as
stored; the ``near_match`` columns suggest the listed id a dirty id most
likely stands for (equal after trimming and upper-casing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, date_lit, day_of
from storepulse.sources.recipients import BOARD
from storepulse.tables import LINE_COLUMNS


def _norm_id(c: str) -> F.Column:
    return F.upper(F.trim(F.col(c)))


def reused_sales_codes(receipt_lines: DataFrame) -> DataFrame:
    """Ticket numbers used by more than one (store, day) pair."""
    pairs = (
        receipt_lines.where(
            F.col("sales_code").isNotNull() & F.col("store_id").isNotNull() & F.col("date").isNotNull()
        )
        .select("sales_code", "store_id", day_of("date").alias("day"))
        .distinct()
    )
    counted = pairs.groupBy("sales_code").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") > 1)
    return (
        pairs.join(counted, "sales_code")
        .groupBy("sales_code", "pairs")
        .agg(
            F.sort_array(F.collect_set("store_id")).alias("stores"),
            F.sort_array(F.collect_set("day")).alias("days"),
        )
    )


def invalid_sale_dates(receipt_lines: DataFrame, earliest: DateLike = "2000-01-01") -> DataFrame:
    """Lines whose date is missing, before ``earliest``, or after the line was loaded."""
    day = day_of("date")
    reason = (
        F.when(F.col("date").isNull(), "null_date")
        .when(day < date_lit(earliest), "too_old")
        .when(day > day_of("loaded_at"), "after_load")
    )
    return receipt_lines.select(*LINE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def repeated_sale_lines(receipt_lines: DataFrame) -> DataFrame:
    """Distinct lines (nulls equal) that occur more than once, with their count."""
    return (
        receipt_lines.groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def near_matches(unknown: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """``unknown`` with ``near_match``: the smallest id of ``known`` that equals its ``column`` after trimming and upper-casing."""
    near = known.groupBy(_norm_id(column).alias("_key")).agg(F.min(column).alias("near_match"))
    return unknown.withColumn("_key", _norm_id(column)).join(near, "_key", "left").drop("_key")


def unknown_product_lines(receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines per product id missing from the catalog, with a likely match."""
    catalog = products.select("product_id").distinct()
    lines = receipt_lines.where(F.col("product_id").isNotNull()).join(catalog, "product_id", "left_anti")
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_distinct("store_id").alias("stores"),
        F.min(day_of("date")).alias("first_day"),
        F.max(day_of("date")).alias("last_day"),
    )
    return near_matches(agg, catalog, "product_id").select("product_id", "lines", "units", "stores", "first_day", "last_day", "near_match")


def unknown_store_lines(receipt_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Sale lines per store id missing from the store list, with a likely match."""
    listed = stores.select("store_id").distinct()
    lines = receipt_lines.where(F.col("store_id").isNotNull()).join(listed, "store_id", "left_anti")
    agg = lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sales_code").alias("sales"),
        F.min(day_of("date")).alias("first_day"),
        F.max(day_of("date")).alias("last_day"),
    )
    return near_matches(agg, listed, "store_id").select("store_id", "lines", "sales", "first_day", "last_day", "near_match")


def input_checks(
    receipt_lines: DataFrame, products: DataFrame, stores: DataFrame, recipients: DataFrame
) -> DataFrame:
    """One table of input problems: ``check``, ``key`` and a count ``n``.

    The sale-line checks share one scan and one aggregate: each line emits one
    row per check it fails, and a single ``groupBy(check, key)`` counts them.
    """
    catalog = products.select("product_id").distinct().withColumn("_in_catalog", F.lit(True))
    listed = stores.select("store_id").distinct().withColumn("_listed", F.lit(True))
    lines = (
        receipt_lines.select("store_id", "product_id", "date")
        .join(catalog, "product_id", "left")
        .join(listed, "store_id", "left")
    )
    null_key = F.lit(None).cast("string")

    def case(check: str, cond, key):
        return F.when(cond, F.struct(F.lit(check).alias("check"), key.alias("key")))

    cases = F.array(
        case("unknown_product", F.col("product_id").isNotNull() & F.col("_in_catalog").isNull(), F.col("product_id")),
        case("unknown_store", F.col("store_id").isNotNull() & F.col("_listed").isNull(), F.col("store_id")),
        case("null_store", F.col("store_id").isNull(), null_key),
        case("null_product", F.col("product_id").isNull(), null_key),
        case("null_date", F.col("date").isNull(), null_key),
    )
    line_checks = (
        lines.select(F.explode(cases).alias("c"))
        .where(F.col("c").isNotNull())
        .groupBy(F.col("c.check").alias("check"), F.col("c.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    repeated = (
        products.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("repeated_product").alias("check"), F.col("product_id").alias("key"), "n")
    )
    managers = recipients.where(F.col("store_id") != F.lit(BOARD)).select("store_id").distinct()
    without_manager = stores.select("store_id").distinct().join(managers, "store_id", "left_anti").select(
        F.lit("store_without_manager").alias("check"), F.col("store_id").alias("key"), F.lit(0).cast("bigint").alias("n")
    )
    unknown_recipient_store = (
        recipients.where(F.col("store_id") != F.lit(BOARD))
        .join(listed, "store_id", "left_anti")
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("recipient_unknown_store").alias("check"), F.col("store_id").alias("key"), "n")
    )
    no_board = (
        recipients.agg(F.count_if(F.col("store_id") == F.lit(BOARD)).alias("boards"))
        .where(F.col("boards") == 0)
        .select(F.lit("no_board").alias("check"), null_key.alias("key"), F.lit(0).cast("bigint").alias("n"))
    )
    return (
        line_checks.unionByName(repeated)
        .unionByName(without_manager)
        .unionByName(unknown_recipient_store)
        .unionByName(no_board)
    )


def late_arrivals(receipt_lines: DataFrame, cutoff_hours: int = 6) -> DataFrame:
    """Per store and day: lines, lines loaded after the report cutoff, and the largest delay."""
    day = day_of("date")
    report_time = F.col("sale_date").cast("timestamp_ntz") + F.make_interval(
        days=F.lit(1), hours=F.lit(int(cutoff_hours))
    )
    lines = receipt_lines.where(F.col("store_id").isNotNull() & F.col("date").isNotNull()).select(
        "store_id", day.alias("sale_date"), "loaded_at"
    )
    return lines.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("loaded_at") > report_time).alias("late_lines"),
        F.max(F.datediff(day_of("loaded_at"), F.col("sale_date"))).cast("int").alias("max_delay_days"),
    )


def store_calendar_gaps(receipt_lines: DataFrame, stores: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Maximal runs of days in [start, end] on which a listed store had no line.

    Each store gets two sentinel days just outside the range; with the days it
    sold, consecutive days more than one apart bound a gap.  The window per
    store holds at most one row per day of the range.
    """
    listed = stores.select("store_id").distinct()
    active = (
        receipt_lines.where(F.col("store_id").isNotNull() & day_of("date").between(date_lit(start), date_lit(end)))
        .select("store_id", day_of("date").alias("day"))
        .distinct()
        .join(listed, "store_id", "left_semi")
    )
    sentinels = listed.select(
        "store_id",
        F.explode(F.array(F.date_sub(date_lit(start), 1), F.date_add(date_lit(end), 1))).alias("day"),
    )
    w = Window.partitionBy("store_id").orderBy("day")
    marks = active.unionByName(sentinels).withColumn("prev", F.lag("day").over(w))
    gaps = marks.where(F.datediff("day", "prev") > 1).select(
        "store_id",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
    )
    return gaps.withColumn("days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))


REUSED_SALES_CODES_SQL = """
WITH p AS (SELECT DISTINCT sales_code, store_id, CAST(date AS DATE) AS d FROM receipt_lines
           WHERE sales_code IS NOT NULL AND store_id IS NOT NULL AND date IS NOT NULL)
SELECT sales_code, count(*) AS pairs, list_sort(list_distinct(list(store_id))) AS stores,
       list_sort(list_distinct(list(d))) AS days
FROM p GROUP BY sales_code HAVING count(*) > 1
"""

INVALID_SALE_DATES_SQL = """
SELECT sales_code, date, store_id, product_id, quantity, loaded_at,
       CASE WHEN date IS NULL THEN 'null_date'
            WHEN CAST(date AS DATE) < DATE '2000-01-01' THEN 'too_old'
            ELSE 'after_load' END AS reason
FROM receipt_lines
WHERE date IS NULL OR CAST(date AS DATE) < DATE '2000-01-01' OR CAST(date AS DATE) > CAST(loaded_at AS DATE)
"""

REPEATED_SALE_LINES_SQL = """
SELECT sales_code, date, store_id, product_id, quantity, loaded_at, count(*) AS copies
FROM receipt_lines GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_PRODUCT_LINES_SQL = """
WITH u AS (
  SELECT product_id, count(*) AS lines, sum(quantity) AS units, count(DISTINCT store_id) AS stores,
         min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day
  FROM receipt_lines l
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
  GROUP BY product_id),
n AS (SELECT upper(trim(product_id)) AS k, min(product_id) AS near_match FROM products GROUP BY 1)
SELECT u.*, n.near_match FROM u LEFT JOIN n ON upper(trim(u.product_id)) = n.k
"""

UNKNOWN_STORE_LINES_SQL = """
WITH u AS (
  SELECT store_id, count(*) AS lines, count(DISTINCT sales_code) AS sales,
         min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day
  FROM receipt_lines l
  WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = l.store_id)
  GROUP BY store_id),
n AS (SELECT upper(trim(store_id)) AS k, min(store_id) AS near_match FROM stores GROUP BY 1)
SELECT u.*, n.near_match FROM u LEFT JOIN n ON upper(trim(u.store_id)) = n.k
"""

INPUT_CHECKS_SQL = """
SELECT 'unknown_product' AS "check", product_id AS key, count(*) AS n FROM receipt_lines l
 WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
 GROUP BY product_id
UNION ALL
SELECT 'unknown_store', store_id, count(*) FROM receipt_lines l
 WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = l.store_id)
 GROUP BY store_id
UNION ALL SELECT 'null_store', NULL, count(*) FROM receipt_lines WHERE store_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'null_product', NULL, count(*) FROM receipt_lines WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'null_date', NULL, count(*) FROM receipt_lines WHERE date IS NULL HAVING count(*) > 0
UNION ALL SELECT 'repeated_product', product_id, count(*) FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'store_without_manager', s.store_id, 0 FROM stores s
 WHERE NOT EXISTS (SELECT 1 FROM recipients r WHERE r.store_id = s.store_id AND r.store_id <> 'BOARD')
UNION ALL SELECT 'recipient_unknown_store', store_id, count(*) FROM recipients r
 WHERE store_id <> 'BOARD' AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = r.store_id)
 GROUP BY store_id
UNION ALL SELECT 'no_board', NULL, 0 FROM recipients HAVING count(*) FILTER (WHERE store_id = 'BOARD') = 0
"""

LATE_ARRIVALS_SQL = """
SELECT store_id, CAST(date AS DATE) AS sale_date, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at > CAST(CAST(date AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL ${cutoff_hours} HOUR) AS late_lines,
       CAST(max(CAST(loaded_at AS DATE) - CAST(date AS DATE)) AS INTEGER) AS max_delay_days
FROM receipt_lines WHERE store_id IS NOT NULL AND date IS NOT NULL
GROUP BY store_id, CAST(date AS DATE)
"""

STORE_CALENDAR_GAPS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '${from_date}', DATE '${to_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
active AS (SELECT DISTINCT store_id, CAST(date AS DATE) AS d FROM receipt_lines WHERE date IS NOT NULL),
silent AS (
  SELECT s.store_id, days.d FROM stores s, days
  WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.store_id = s.store_id AND a.d = days.d)),
g AS (SELECT store_id, d, d - CAST(row_number() OVER (PARTITION BY store_id ORDER BY d) AS INTEGER) AS grp FROM silent)
SELECT store_id, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY store_id, grp
"""
