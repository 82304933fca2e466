"""Streaming KPIs: per store day, with late-line routing, and running year totals.

Exact distinct counts cannot be a streaming aggregate, so the per-day KPIs are
kept as tables rather than in-memory state.  Each micro-batch:

1. reduces its lines to (store, day, product) keys with their revenue and
   (store, day, sale) keys, in one aggregation together with the earlier keys
   of the batch's months (the key table is partitioned by month), which tells
   the keys that no earlier batch saw;
2. writes the batch's per-store-day increments under its own batch id, and
   appends those keys.

The current KPI table is the sum of all increments, so a late line simply
adds to its own day.  A replayed batch ignores keys of its own id and
overwrites its own increments, so replays never double a line; the streaming
checkpoint records which batches are done.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.dates import day_of, timestamp_lit
from storepulse.operators.kpis import avg_ticket
from storepulse.operators.pricing import REVENUE_TYPE, is_priced, line_revenue, price_facts

KEYS_SCHEMA = "store_id string, sale_date date, kind string, key string, batch_id bigint, month date"
DELTAS_SCHEMA = (
    "store_id string, sale_date date, d_revenue decimal(38,2), d_priced bigint, d_products bigint, "
    "d_sales bigint, batch_id bigint"
)


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


class StoreDayIncrements:
    """Per-store-day KPI increments kept under ``state_dir``."""

    def __init__(self, products: DataFrame, state_dir: str):
        self.prices = price_facts(products)
        self.state_dir = state_dir.rstrip("/")

    @property
    def keys_path(self) -> str:
        return f"{self.state_dir}/keys"

    @property
    def deltas_path(self) -> str:
        return f"{self.state_dir}/deltas"

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of lines (with ``sale_date``) into the increments."""
        spark = lines.sparkSession
        by_product = F.struct(F.lit("p").alias("kind"), F.col("product_id").alias("key"), line_revenue().cast(REVENUE_TYPE).alias("revenue"), is_priced().alias("priced"))
        by_sale = F.struct(F.lit("s").alias("kind"), F.col("sales_code").cast("string").alias("key"), F.lit(None).cast(REVENUE_TYPE).alias("revenue"), F.lit(False).alias("priced"))
        keys = lines.join(self.prices, "product_id", "left").select("store_id", "sale_date", F.inline(F.array(by_product, by_sale)), F.lit(False).alias("seen"))
        seen = _read_or_none(spark, self.keys_path, KEYS_SCHEMA)
        if seen is not None:
            # The months a batch touches are few; listing them prunes the key table's partitions.
            months = [r[0] for r in lines.select(F.trunc("sale_date", "month")).distinct().collect()]
            earlier = seen.where(F.col("month").isin(months) & (F.col("batch_id") < batch_id))
            keys = keys.unionByName(earlier.select("store_id", "sale_date", "kind", "key", F.lit(True).alias("seen")), allowMissingColumns=True)
        found = (
            keys.groupBy("store_id", "sale_date", "kind", "key")
            .agg(F.sum("revenue").alias("revenue"), F.count_if("priced").alias("priced"), F.max("seen").alias("seen"), F.min("seen").alias("only_seen"))
            .where(~F.col("only_seen"))
            .withColumn("fresh", ~F.col("seen") & F.col("key").isNotNull())
            .persist()
        )
        try:
            deltas = found.groupBy("store_id", "sale_date").agg(
                F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("d_revenue"),
                F.sum("priced").alias("d_priced"),
                F.count_if(F.col("fresh") & (F.col("kind") == "p")).alias("d_products"),
                F.count_if(F.col("fresh") & (F.col("kind") == "s")).alias("d_sales"),
            )
            deltas.repartition(1).write.mode("overwrite").parquet(f"{self.deltas_path}/batch_id={batch_id}")
            # Last, as writing to the key table makes Spark drop what it keeps of frames that read it.
            (
                found.where("fresh")
                .select("store_id", "sale_date", "kind", "key", F.lit(batch_id).cast("bigint").alias("batch_id"), F.trunc("sale_date", "month").alias("month"))
                .repartition("month", "store_id")  # one task for a whole month would grow with the batch
                .sortWithinPartitions("month", "sale_date", "store_id")
                .write.mode("append")
                .partitionBy("month")
                .parquet(self.keys_path)
            )
        finally:
            found.unpersist()

    @property
    def base_path(self) -> str:
        return f"{self.state_dir}/base"

    def _increments(self, spark: SparkSession) -> DataFrame | None:
        """The latest compacted base plus every increment written after it."""
        deltas = _read_or_none(spark, self.deltas_path, DELTAS_SCHEMA)
        base = _read_or_none(spark, self.base_path, BASE_SCHEMA)
        if base is None:
            return deltas
        version = base.agg(F.max("upto")).first()[0]
        kept = base.where(F.col("upto") == version).withColumn("batch_id", F.col("upto")).drop("upto")
        if deltas is None:
            return kept
        return kept.unionByName(deltas.where(F.col("batch_id") > version))

    def compact(self, spark: SparkSession, upto_batch: int) -> None:
        """Fold the increments of batches up to ``upto_batch`` into one base version.

        Reads of the current table then scan the base and only later
        increments.  Earlier increments stay where they are (a retention job
        may remove them); a base version is rewritten whole if compaction runs
        again for the same batch.
        """
        increments = self._increments(spark)
        if increments is None:
            return
        folded = (
            increments.where(F.col("batch_id") <= upto_batch)
            .groupBy("store_id", "sale_date")
            .agg(
                F.sum("d_revenue").cast(REVENUE_TYPE).alias("d_revenue"),
                F.sum("d_priced").alias("d_priced"),
                F.sum("d_products").alias("d_products"),
                F.sum("d_sales").alias("d_sales"),
            )
        )
        folded.write.mode("overwrite").parquet(f"{self.base_path}/upto={upto_batch}")

    def current(self, spark: SparkSession, first_day=None, last_day=None) -> DataFrame:
        """The KPI table as of the last completed batch (optionally only days in a range)."""
        deltas = self._increments(spark)
        if deltas is None:
            return spark.createDataFrame([], STORE_DAY_KPIS_SCHEMA)
        if first_day is not None:
            deltas = deltas.where(F.col("sale_date") >= F.lit(first_day))
        if last_day is not None:
            deltas = deltas.where(F.col("sale_date") <= F.lit(last_day))
        totals = deltas.groupBy("store_id", "sale_date").agg(
            F.sum("d_revenue").cast(REVENUE_TYPE).alias("revenue"),
            F.sum("d_priced").alias("_priced"),
            F.sum("d_products").alias("distinct_products"),
            F.sum("d_sales").alias("distinct_sales"),
        )
        return totals.where(F.col("_priced") > 0).select(
            "store_id", "sale_date", "revenue", "distinct_products", "distinct_sales",
            avg_ticket(F.col("revenue"), F.col("distinct_sales")).alias("avg_ticket"),
        )


BASE_SCHEMA = (
    "store_id string, sale_date date, d_revenue decimal(38,2), d_priced bigint, d_products bigint, "
    "d_sales bigint, upto bigint"
)

STORE_DAY_KPIS_SCHEMA = (
    "store_id string, sale_date date, revenue decimal(38,2), distinct_products bigint, "
    "distinct_sales bigint, avg_ticket double"
)


def _usable(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("store_id").isNotNull() & F.col("date").isNotNull()).select(
        "sales_code", day_of("date").alias("sale_date"), "store_id", "product_id", "quantity", "loaded_at"
    )


def start_store_day_kpis(
    lines: DataFrame, products: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> tuple[StreamingQuery, StoreDayIncrements]:
    """Keep per-store-day KPIs current as lines arrive (late lines revise their day)."""
    increments = StoreDayIncrements(products, state_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        increments.apply(batch.drop("loaded_at"), batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    query = (
        _usable(lines).writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    return query, increments


def on_time(allowed_hours: int):
    """Column: the line arrived at most ``allowed_hours`` after the midnight ending its day."""
    deadline = F.col("sale_date").cast("timestamp_ntz") + F.make_interval(
        days=F.lit(1), hours=F.lit(int(allowed_hours))
    )
    return F.col("loaded_at") <= deadline


def start_late_line_routing(
    lines: DataFrame,
    products: DataFrame,
    state_dir: str,
    late_path: str,
    checkpoint_dir: str,
    allowed_hours: int = 30,
    available_now: bool = True,
) -> tuple[list[StreamingQuery], StoreDayIncrements]:
    """Count on-time lines per store day; send late lines to a side table.

    A store day closes once the stream has seen a line loaded after its
    deadline; its final KPI row is then written once to ``closed`` under the
    batch that closed it.
    """
    increments = StoreDayIncrements(products, state_dir)
    closed_path = f"{state_dir.rstrip('/')}/closed"
    progress_path = f"{state_dir.rstrip('/')}/progress"
    usable = _usable(lines)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timely = batch.where(on_time(allowed_hours))
        increments.apply(timely.drop("loaded_at"), batch_id)
        high = batch.agg(F.max("loaded_at").alias("m")).first()["m"]
        progress = _read_or_none(spark, progress_path, "watermark timestamp_ntz, batch_id bigint")
        before = None
        if progress is not None:
            before = progress.where(F.col("batch_id") < batch_id).agg(F.max("watermark")).first()[0]
        if high is not None and (before is None or high > before):
            deadline = F.col("sale_date").cast("timestamp_ntz") + F.make_interval(
                days=F.lit(1), hours=F.lit(int(allowed_hours))
            )
            now_closed = deadline < timestamp_lit(high)
            if before is not None:
                now_closed = now_closed & (deadline >= timestamp_lit(before))
            # Only days whose deadline falls between the two watermarks can close now.
            shift = dt.timedelta(days=1, hours=int(allowed_hours))
            first = (before - shift).date() if before is not None else None
            last = (high - shift).date()
            rows = increments.current(spark, first, last).where(now_closed)
            rows.write.mode("overwrite").parquet(f"{closed_path}/batch_id={batch_id}")
            spark.createDataFrame([(high, batch_id)], "watermark timestamp_ntz, batch_id bigint").write.mode(
                "overwrite"
            ).parquet(f"{progress_path}/batch_id={batch_id}")

    kpi_query = (
        usable.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/on_time")
        .trigger(**trigger)
        .start()
    )
    late = lines.where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull()
    ).withColumn("sale_date", day_of("date")).where(~on_time(allowed_hours)).drop("sale_date")
    late_query = (
        late.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/late")
        .trigger(**trigger)
        .start(late_path)
    )
    return [kpi_query, late_query], increments


YTD_STREAM_SCHEMA = "store_id string, year int, revenue decimal(38,2), lines bigint, last_loaded_at timestamp_ntz"


def start_ytd_revenue(
    lines: DataFrame, products: DataFrame, updates_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running revenue per store and year as a streaming aggregate (update mode).

    Each batch's changed rows are stored under the batch id; the current table
    is the latest row of each store and year.
    """
    priced = _usable(lines).join(price_facts(products), "product_id", "left")
    totals = priced.groupBy("store_id", F.year("sale_date").alias("year")).agg(
        F.sum(line_revenue()).alias("revenue_raw"),
        F.count(F.lit(1)).alias("lines"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(is_priced()).alias("priced"),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{updates_path.rstrip('/')}/batch_id={batch_id}"
        )

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def current_ytd_revenue(spark: SparkSession, updates_path: str) -> DataFrame:
    updates = _read_or_none(
        spark,
        updates_path,
        "store_id string, year int, revenue_raw decimal(38,2), lines bigint, last_loaded_at timestamp_ntz, "
        "priced bigint, batch_id bigint",
    )
    if updates is None:
        return spark.createDataFrame([], YTD_STREAM_SCHEMA)
    latest = updates.groupBy("store_id", "year").agg(F.max_by(F.struct("*"), "batch_id").alias("r"))
    return latest.where(F.col("r.priced") > 0).select(
        "store_id",
        "year",
        F.coalesce(F.col("r.revenue_raw"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        F.col("r.lines").alias("lines"),
        F.col("r.last_loaded_at").alias("last_loaded_at"),
    )


def run_all(queries: list[StreamingQuery], on_done: Callable[[], None] | None = None) -> None:
    for q in queries:
        q.awaitTermination()
    if on_done:
        on_done()



STORE_DAY_KPIS_SQL = """
WITH l AS (SELECT CAST(date AS DATE) AS sale_date, store_id, product_id, sales_code, quantity, loaded_at
           FROM receipt_lines WHERE store_id IS NOT NULL AND date IS NOT NULL ${line_filter}),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id),
a AS (SELECT l.store_id, l.sale_date, CAST(coalesce(sum(l.quantity * p.price), 0) AS DECIMAL(38,2)) AS revenue,
             count(DISTINCT l.product_id) AS distinct_products, count(DISTINCT l.sales_code) AS distinct_sales,
             count(p.product_id) AS priced
      FROM l LEFT JOIN p ON l.product_id = p.product_id GROUP BY l.store_id, l.sale_date)
SELECT store_id, sale_date, revenue, distinct_products, distinct_sales,
       CAST(revenue AS DOUBLE) / nullif(distinct_sales, 0) AS avg_ticket
FROM a WHERE priced > 0
"""

LATE_LINE_STREAM_SQL = """
SELECT store_id, sale_date, revenue, distinct_products, distinct_sales FROM (${on_time_kpis})
"""

YTD_REVENUE_STREAM_SQL = """
WITH l AS (SELECT year(CAST(date AS DATE)) AS year, store_id, product_id, quantity, loaded_at
           FROM receipt_lines WHERE store_id IS NOT NULL AND date IS NOT NULL),
p AS (SELECT product_id, sum(unit_price) AS price FROM products GROUP BY product_id)
SELECT l.store_id, CAST(l.year AS INTEGER) AS year,
       CAST(coalesce(sum(l.quantity * p.price), 0) AS DECIMAL(38,2)) AS revenue,
       count(*) AS lines, max(l.loaded_at) AS last_loaded_at
FROM l LEFT JOIN p ON l.product_id = p.product_id
GROUP BY l.store_id, l.year HAVING count(p.product_id) > 0
"""
