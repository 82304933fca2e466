"""The whole daily report run for one report date.

Order of work, so that a stopped run can simply be run again:

1. KPIs of the report date, checkpointed (a few rows per store) because
   summaries, rankings and messages all reuse them;
2. the year-to-date sales snapshot and the ranking snapshot, each replacing
   the report date's partition of its table;
3. one workbook per managed store with detail lines (read back from the
   snapshot just written, so the sale lines are scanned once) and the two
   board ranking workbooks, each with a manifest of the files written;
4. last, the outbox partition of the report date, whose attachments are
   checked against the manifests - no message names a file not yet written.

Every output of the report date is replaced whole on a re-run and outputs of
other dates are never touched, so running the job again after a stop leaves
the same outputs as one clean run, with no message twice.

Tables live under ``<out_dir>/_Tables``; workbooks under ``<out_dir>/<slug>/``
and ``<out_dir>/board_of_directors/``.  Slugs are case-folded, so they never
collide with ``_Tables``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from storepulse.functions.dates import DateLike, as_date
from storepulse.operators import detail, kpis, ranking
from storepulse.operators.stores import store_slugs
from storepulse.plans import reports
from storepulse.sinks import snapshots
from storepulse.sinks.workbook_export import export_ranking_workbooks, export_store_workbooks
from storepulse.sources.recipients import recipient_routing

JOB_COLUMNS = (
    "report_date", "audience", "store_id", "recipient", "subject", "html_body", "attachments",
    "missing_attachments",
)


@dataclass(frozen=True)
class Layout:
    """Where the daily run keeps its outputs under ``out_dir``."""

    out_dir: str

    @property
    def tables(self) -> str:
        return f"{self.out_dir.rstrip('/')}/_Tables"

    @property
    def sales_snapshot(self) -> str:
        return f"{self.tables}/sales_snapshot"

    @property
    def ranking_snapshot(self) -> str:
        return f"{self.tables}/ranking_snapshot"

    @property
    def outbox(self) -> str:
        return f"{self.tables}/outbox"

    def store_manifest(self, as_of: DateLike) -> str:
        return f"{self.tables}/manifests/stores/report_date={as_date(as_of).isoformat()}"

    def ranking_manifest(self, as_of: DateLike) -> str:
        return f"{self.tables}/manifests/rankings/report_date={as_date(as_of).isoformat()}"


@dataclass(frozen=True)
class Inputs:
    receipt_lines: DataFrame
    products: DataFrame
    stores: DataFrame
    recipients: DataFrame
    targets: DataFrame


def run_daily(
    inputs: Inputs,
    as_of: DateLike,
    out_dir: str,
    sender: str,
    signature: str,
    redirect: str | None = None,
    placeholder_domain: str = "address.example",
) -> DataFrame:
    """Run the daily report for ``as_of``; return its outbox rows (read back)."""
    as_of = as_date(as_of)
    layout = Layout(out_dir)
    period = kpis.period_kpis(inputs.receipt_lines, inputs.products, as_of).checkpoint()
    summary = kpis.kpi_summary(period, require_both=False)
    ranked = ranking.store_ranking(period, inputs.stores)
    slugs = store_slugs(inputs.stores)
    routed = recipient_routing(inputs.recipients, inputs.stores, summary, redirect, placeholder_domain)

    all_detail = detail.sales_detail(
        inputs.receipt_lines, inputs.products, inputs.stores, inputs.recipients, as_of, managed_only=False
    )
    snapshot = snapshots.sales_snapshot(all_detail, layout.sales_snapshot, as_of)
    snapshots.ranking_snapshot(ranked, layout.ranking_snapshot, as_of)

    managed = snapshot.join(detail.managed_stores(inputs.recipients), "store_id", "left_semi").select(
        *detail.DETAIL_COLUMNS
    )
    store_files = export_store_workbooks(managed, slugs, out_dir, as_of, layout.store_manifest(as_of))
    board_files = export_ranking_workbooks(ranked, out_dir, as_of, layout.ranking_manifest(as_of))

    managers = reports.manager_messages(routed, summary, inputs.targets, slugs, as_of, sender, signature)
    board = reports.board_message(routed, ranking.best_worst_store(ranked), as_of, sender, signature)
    outbox = reports.daily_outbox(managers, board, as_of)
    checked = reports.with_checked_attachments(
        outbox, store_files.select("path").unionByName(board_files.select("path"))
    )
    written = snapshots.outbox_snapshot(checked, layout.outbox, as_of)
    return written.select(*JOB_COLUMNS)


def restart_daily(inputs: Inputs, as_of: DateLike, out_dir: str, sender: str, signature: str,
                  redirect: str | None = None, placeholder_domain: str = "address.example") -> DataFrame:
    """Finish a stopped daily run: every output of ``as_of`` is rewritten whole.

    Partial snapshot partitions, workbooks and a partial or complete outbox
    partition of ``as_of`` are replaced; other report dates are not touched.
    """
    return run_daily(inputs, as_of, out_dir, sender, signature, redirect, placeholder_domain)
