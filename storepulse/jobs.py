"""Job entry points: one function per named report, taking ``(spark, tables_dir)``.

Each job reads the input tables from ``tables_dir`` and returns the report as a
DataFrame.  Run parameters come from the Spark session configuration, so a
scheduler passes them with ``--conf``; unset keys fall back to the defaults
below.

==================================  ===============================================
``storepulse.asOf``                 report date (ISO), default 2024-11-29
``storepulse.fromDate``             first report date of range jobs (2023-10-01)
``storepulse.toDate``               last report date of range jobs (2024-12-31)
``storepulse.outDir``               output folder of jobs that write files
``storepulse.sender``               sender address of report messages
``storepulse.signature``            signature line of report messages
``storepulse.redirect``             optional test mailbox LOCAL@DOMAIN
``storepulse.placeholderDomain``    domain of placeholder addresses
``storepulse.cutoffHours``          hours after midnight a daily report is made (6)
``storepulse.allowedHours``         lateness after which a line is late (30)
``storepulse.metric``               KPI ranked by the metric ranking (revenue)
``storepulse.k``                    size of top-k reports (10 per store, 20 chain)
``storepulse.threshold``            z score of revenue anomalies (3)
``storepulse.minSales``             baskets a frequent pair needs (20)
``storepulse.minSupport``           share of baskets a frequent set needs (0.001)
``storepulse.minShare``             share of stores that sell a product others miss (0.5)
``storepulse.segments``             number of store segments (4)
``storepulse.loadSteps``            loads of a backlog catch-up (4)
``storepulse.until``                end of a single incremental load (timestamp)
==================================  ===============================================

When ``storepulse.outDir`` is unset, writing jobs use a fresh folder under the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
is shared storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.dates import as_date
from storepulse.session import qualified, work_dir
from storepulse.operators import approx, assortment, baskets, demand, detail, forecast, history, kpis, segments, pace, pricing, products, quality, ranking, repairs, returns, stores, tickets
from storepulse.operators import scorecard as scorecards
from storepulse.plans import consolidation, corrections, daily_job, reports
from storepulse.sinks import snapshots
from storepulse.sinks.workbook_export import export_ranking_workbooks, export_store_workbooks
from storepulse.sources import catalog, recipients, sales, workbooks
from storepulse.tables import Tables

PREFIX = "storepulse."
DEFAULTS = {
    "asOf": "2024-11-29",
    "fromDate": "2023-10-01",
    "toDate": "2024-12-31",
    "sender": "reports@retail.example",
    "signature": "Retail Reporting Team",
    "redirect": "",
    "placeholderDomain": "address.example",
    "cutoffHours": "6",
    "allowedHours": "30",
    "k": "",
    "metric": "revenue",
}


def param(spark: SparkSession, name: str, default: str | None = None) -> str:
    fallback = DEFAULTS.get(name, "") if default is None else default
    return spark.conf.get(PREFIX + name, fallback)


def as_of(spark: SparkSession) -> dt.date:
    return as_date(param(spark, "asOf"))


def date_range(spark: SparkSession) -> tuple[dt.date, dt.date]:
    return as_date(param(spark, "fromDate")), as_date(param(spark, "toDate"))


def out_dir(spark: SparkSession) -> str:
    configured = param(spark, "outDir", "")
    if configured:
        # Without a scheme, tasks would write to their own disk.
        return configured if "://" in configured or spark.sparkContext.master.startswith("local") else qualified(spark, configured)
    return f"{work_dir(spark)}/reports-{uuid.uuid4().hex}"


# --- KPIs -------------------------------------------------------------------


def period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.period_kpis(t.receipt_lines, t.products, as_of(spark))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_summary(period_kpis(spark, tables_dir), require_both=True)


def kpi_summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_summary(period_kpis(spark, tables_dir), require_both=False)


def repaired_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return repairs.repaired_kpis(t.receipt_lines, t.products, t.stores, as_of(spark))


def chain_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.chain_kpis(t.receipt_lines, t.products, as_of(spark))


def monthly_store_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.monthly_store_kpis(t.receipt_lines, t.products)


def priced_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.priced_sale_lines(t.receipt_lines, t.products)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_sales(Tables(spark, tables_dir).receipt_lines, as_of(spark))


def ytd_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.ytd_sales(Tables(spark, tables_dir).receipt_lines, as_of(spark))


# --- rankings and scorecards ------------------------------------------------


def store_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ranking.store_ranking(period_kpis(spark, tables_dir), t.stores)


def store_ranking_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ranking.store_ranking_by_metric(
        period_kpis(spark, tables_dir), t.stores, param(spark, "metric")
    )


def best_worst_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.best_worst_store(store_ranking(spark, tables_dir))


def store_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.store_revenue_share(store_ranking(spark, tables_dir))


def scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scorecards.scorecard(kpi_summary_all(spark, tables_dir), t.targets)


def ytd_target_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pace.ytd_target_pace(period_kpis(spark, tables_dir), t.targets, as_of(spark))


def prior_year_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pace.prior_year_kpis(t.receipt_lines, t.products, as_of(spark))


# --- tickets, products and returns ------------------------------------------


def sale_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tickets.sale_tickets(t.receipt_lines, t.products)


def product_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return products.product_sales_by_store(t.receipt_lines, t.products, as_of(spark))


def top_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    k = int(param(spark, "k") or 10)
    return products.top_products_per_store(product_sales_by_store(spark, tables_dir), t.products, k)


def unpriced_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return products.unpriced_sales(t.receipt_lines, t.products, as_of(spark))


def duplicate_price_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return products.duplicate_price_impact(t.receipt_lines, t.products, as_of(spark))


def returns_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return returns.returns_by_store(t.receipt_lines, t.products, as_of(spark))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.product_return_rates(Tables(spark, tables_dir).receipt_lines, as_of(spark))


def product_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assortment.product_mix_by_store(t.receipt_lines, t.products, t.product_categories, as_of(spark))


def assortment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return assortment.assortment_gaps(product_sales_by_store(spark, tables_dir), t.products, t.stores, float(param(spark, "minShare", "0.5")))


# --- input tables and data quality ------------------------------------------


def catalog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog with copy counts; also writes the typed catalog table."""
    t = Tables(spark, tables_dir)
    result = catalog.catalog_ingest(t.products)
    target = f"{out_dir(spark)}/catalog"
    catalog.write_catalog(result, target)
    return spark.read.parquet(target)


def recipients_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recipients.recipients_ingest(t.recipients, t.stores)


def recipient_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recipients.recipient_routing(
        t.recipients,
        t.stores,
        kpi_summary_all(spark, tables_dir),
        redirect=param(spark, "redirect") or None,
        placeholder_domain=param(spark, "placeholderDomain"),
    )


def store_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_slugs(Tables(spark, tables_dir).stores)


def reused_sales_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reused_sales_codes(Tables(spark, tables_dir).receipt_lines)


def invalid_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_sale_dates(Tables(spark, tables_dir).receipt_lines)


def repeated_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_sale_lines(Tables(spark, tables_dir).receipt_lines)


def unknown_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unknown_product_lines(t.receipt_lines, t.products)


def unknown_store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unknown_store_lines(t.receipt_lines, t.stores)


def input_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.input_checks(t.receipt_lines, t.products, t.stores, t.recipients)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.late_arrivals(t.receipt_lines, int(param(spark, "cutoffHours")))


def store_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, end = date_range(spark)
    return quality.store_calendar_gaps(t.receipt_lines, t.stores, start, end)


# --- detail and messages ----------------------------------------------------


def sales_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return detail.sales_detail(t.receipt_lines, t.products, t.stores, t.recipients, as_of(spark))


def kpi_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_tables(scorecard(spark, tables_dir))


def _message_parts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Manager and board messages built on one KPI plan (shared by both, so its shuffle is reused)."""
    t = Tables(spark, tables_dir)
    period = kpis.period_kpis(t.receipt_lines, t.products, as_of(spark))
    summary = kpis.kpi_summary(period, require_both=False)
    routed = recipients.recipient_routing(
        t.recipients, t.stores, summary, redirect=param(spark, "redirect") or None,
        placeholder_domain=param(spark, "placeholderDomain"),
    )
    managers = reports.manager_messages(
        routed, summary, t.targets, stores.store_slugs(t.stores), as_of(spark),
        param(spark, "sender"), param(spark, "signature"),
    )
    board = reports.board_message(
        routed, ranking.best_worst_store(ranking.store_ranking(period, t.stores)), as_of(spark),
        param(spark, "sender"), param(spark, "signature"),
    )
    return managers, board


def manager_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _message_parts(spark, tables_dir)[0]


def correction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages to managers whose store's target results changed after the reports of the date range."""
    t = Tables(spark, tables_dir)
    start, end = date_range(spark)
    reported = history.reported_history(t.receipt_lines, t.products, start, end, int(param(spark, "cutoffHours")))
    work_dir(spark)
    changes = corrections.changed_statuses(reported, _history(spark, tables_dir), t.targets).checkpoint()
    routed = recipients.recipient_routing(
        t.recipients, t.stores, changes, redirect=param(spark, "redirect") or None, placeholder_domain=param(spark, "placeholderDomain")
    )
    return corrections.correction_messages(changes, routed, param(spark, "sender"), param(spark, "signature"))


def board_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _message_parts(spark, tables_dir)[1]


def daily_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    managers, board = _message_parts(spark, tables_dir)
    return reports.daily_outbox(managers, board, as_of(spark))


# --- workbooks, snapshots and the daily run ---------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> daily_job.Inputs:
    t = Tables(spark, tables_dir)
    return daily_job.Inputs(t.receipt_lines, t.products, t.stores, t.recipients, t.targets)


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded upload lines; unreadable files go to a side table under the output folder."""
    lines, rejects = workbooks.workbook_ingest(Tables(spark, tables_dir).upload_files)
    rejects.write.mode("overwrite").parquet(f"{out_dir(spark)}/upload_rejects")
    return lines


def workbook_header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbooks.workbook_header_map(Tables(spark, tables_dir).upload_files)


def upload_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all uploads by path into the upload-lines table and return its content."""
    base = out_dir(spark)
    table, rejects = workbooks.upsert_uploads(None, Tables(spark, tables_dir).upload_files)
    table.write.mode("overwrite").parquet(f"{base}/upload_lines")
    rejects.write.mode("overwrite").parquet(f"{base}/upload_rejects")
    return workbooks.upload_merge_view(spark.read.parquet(f"{base}/upload_lines"))


def upload_problem_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and cells of the latest uploads that the reports can't use, with the managers to ask."""
    t = Tables(spark, tables_dir)
    return workbooks.upload_problems(t.upload_files, t.products, t.stores, t.recipients)


def consolidated_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the sales table from tills and workbooks, then the store KPIs over all its lines."""
    t = Tables(spark, tables_dir)
    uploads = upload_merge(spark, tables_dir)
    table = consolidation.consolidate_sales(t.receipt_lines, uploads, f"{out_dir(spark)}/consolidated_sales")
    return consolidation.consolidated_kpis(table, t.products, as_of(spark))


def store_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that were reported only by the tills or only by workbooks."""
    return consolidation.store_day_completeness(Tables(spark, tables_dir).receipt_lines, upload_merge(spark, tables_dir))


def store_workbook_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = out_dir(spark)
    layout = daily_job.Layout(base)
    t = Tables(spark, tables_dir)
    rows = detail.sales_detail(t.receipt_lines, t.products, t.stores, t.recipients, as_of(spark))
    return export_store_workbooks(
        rows, stores.store_slugs(t.stores), base, as_of(spark), layout.store_manifest(as_of(spark))
    )


def workbook_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the store workbooks, then read them back with the ingest rules."""
    base = out_dir(spark).rstrip("/")
    spark.conf.set(PREFIX + "outDir", base)
    try:
        manifest = store_workbook_export(spark, tables_dir)
    finally:
        spark.conf.unset(PREFIX + "outDir")
    decoded = workbooks.read_workbook_files(manifest, base)
    return decoded.where(F.col("reason").isNull()).drop("reason")


def sales_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = detail.sales_detail(
        t.receipt_lines, t.products, t.stores, t.recipients, as_of(spark), managed_only=False
    )
    return snapshots.sales_snapshot(rows, daily_job.Layout(out_dir(spark)).sales_snapshot, as_of(spark))


def ranking_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.ranking_snapshot(
        store_ranking(spark, tables_dir), daily_job.Layout(out_dir(spark)).ranking_snapshot, as_of(spark)
    )


def _written_files(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    layout = daily_job.Layout(base)
    t = Tables(spark, tables_dir)
    d = as_of(spark)
    rows = detail.sales_detail(t.receipt_lines, t.products, t.stores, t.recipients, d)
    store_files = export_store_workbooks(rows, stores.store_slugs(t.stores), base, d, layout.store_manifest(d))
    board_files = export_ranking_workbooks(store_ranking(spark, tables_dir), base, d, layout.ranking_manifest(d))
    return store_files.select("path").unionByName(board_files.select("path"))


def attachment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the workbooks of the report date, then match the outbox attachments against them."""
    base = out_dir(spark)
    files = _written_files(spark, tables_dir, base)
    return reports.attachment_check(daily_outbox(spark, tables_dir), files)


def outbox_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = out_dir(spark)
    files = _written_files(spark, tables_dir, base)
    checked = reports.with_checked_attachments(daily_outbox(spark, tables_dir), files)
    return snapshots.outbox_snapshot(checked, daily_job.Layout(base).outbox, as_of(spark))


def daily_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    return daily_job.run_daily(
        _inputs(spark, tables_dir),
        as_of(spark),
        out_dir(spark),
        param(spark, "sender"),
        param(spark, "signature"),
        param(spark, "redirect") or None,
        param(spark, "placeholderDomain"),
    )


def daily_report_restart(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Finish a stopped daily run in ``target_dir`` (or the configured output folder)."""
    work_dir(spark)
    return daily_job.restart_daily(
        _inputs(spark, tables_dir),
        as_of(spark),
        target_dir or out_dir(spark),
        param(spark, "sender"),
        param(spark, "signature"),
        param(spark, "redirect") or None,
        param(spark, "placeholderDomain"),
    )


# --- history over a range of report dates -----------------------------------


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, end = date_range(spark)
    return history.kpi_history(t.receipt_lines, t.products, start, end)


def kpi_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows of every report date in the range, written partitioned by report date."""
    target = f"{out_dir(spark)}/kpi_history"
    start, end = date_range(spark)
    rows = _history(spark, tables_dir)
    # An empty row for every date replaces what an earlier run left for dates that have no rows now.
    dates = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("report_date"))
    # One writer per report date: the history holds a few rows per store and date.
    complete = rows.unionByName(dates, allowMissingColumns=True).repartition("report_date")
    writer = complete.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("report_date").parquet(target)  # other dates stay
    cols = ("report_date", "period", "store_id", "revenue", "distinct_products", "distinct_sales", "avg_ticket")
    written = spark.read.schema(rows.schema).parquet(target)
    return written.where(F.col("report_date").between(start, end) & F.col("store_id").isNotNull()).select(*cols)


def ytd_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.ytd_running_revenue(t.receipt_lines, t.products)


def daily_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rank_history(_history(spark, tables_dir), Tables(spark, tables_dir).stores)


def best_worst_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.best_worst_history(daily_rank_history(spark, tables_dir))


def target_hit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.target_hit_days(_history(spark, tables_dir), Tables(spark, tables_dir).targets)


def target_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    daily_target = scorecards.target_table(t.targets).where(F.col("kpi") == "revenue").select("period", "target")
    return history.target_streaks(_history(spark, tables_dir), daily_target.where(F.col("period") == "daily"))


def weekday_revenue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    start, end = date_range(spark)
    return history.weekday_revenue_profile(_history(spark, tables_dir), start, end)


def revenue_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, end = date_range(spark)
    threshold = float(param(spark, "threshold", "3"))
    return history.revenue_anomaly_days(t.receipt_lines, t.products, start, end, threshold)


def late_line_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, end = date_range(spark)
    return history.late_line_restatement(t.receipt_lines, t.products, start, end, int(param(spark, "cutoffHours")))


def revenue_trend_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pace.revenue_trend_projection(t.receipt_lines, t.products, t.targets, as_of(spark))


# --- loading sale lines -----------------------------------------------------


def sales_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = out_dir(spark)
    return sales.sales_lines_ingest(
        Tables(spark, tables_dir).receipt_lines, f"{base}/sales", f"{base}/sales_quarantine"
    )


def incremental_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up a backlog of arrivals in ``storepulse.loadSteps`` loads, then repeat the last one.

    The loads end at evenly spaced points of load time up to the latest
    ``loaded_at``; repeating the last load must add nothing.
    ``storepulse.until`` (a timestamp) instead runs a single load up to it.
    """
    base = out_dir(spark)
    lines = Tables(spark, tables_dir).receipt_lines
    table, quarantine = f"{base}/sales", f"{base}/sales_quarantine"
    configured = param(spark, "until", "")
    if configured:
        return sales.incremental_sales_load(lines, table, quarantine, dt.datetime.fromisoformat(configured))
    bounds = lines.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return sales.incremental_sales_load(lines, table, quarantine, dt.datetime.min)
    steps = max(1, int(param(spark, "loadSteps", "4")))
    cuts = [lo + (hi - lo) * (i + 1) / steps for i in range(steps)] + [hi]
    result = None
    for until in cuts:
        result = sales.incremental_sales_load(lines, table, quarantine, until)
    return result


# --- approximations, baskets and models -------------------------------------


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx.approx_distinct_products(t.receipt_lines, t.products, as_of(spark))


def approx_ticket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx.approx_ticket_quantiles(t.receipt_lines, t.products, as_of(spark))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    k = int(param(spark, "k") or 20)
    return approx.approx_top_products(Tables(spark, tables_dir).receipt_lines, as_of(spark), k)


def frequent_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    start, end = date_range(spark)
    min_sales = int(param(spark, "minSales", "20"))
    return baskets.frequent_product_pairs(Tables(spark, tables_dir).receipt_lines, start, end, min_sales)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    start, end = date_range(spark)
    min_support = float(param(spark, "minSupport", "0.001"))
    return baskets.frequent_itemsets(Tables(spark, tables_dir).receipt_lines, start, end, min_support)


def store_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return segments.store_segments(t.receipt_lines, t.products, as_of(spark), int(param(spark, "segments", "4")))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.daily_revenue_forecast(t.receipt_lines, t.products, as_of(spark))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.product_demand_forecast(Tables(spark, tables_dir).receipt_lines, as_of(spark))


def target_attainment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast.target_attainment_forecast(t.receipt_lines, t.products, t.targets, as_of(spark))


def store_target_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pace.store_target_gap(period_kpis(spark, tables_dir), t.targets, as_of(spark))


def basket_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tickets.basket_size_profile(t.receipt_lines, t.products)
