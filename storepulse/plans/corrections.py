"""Corrected reports for managers whose store's result changed after its report was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.text import html_escape
from storepulse.operators.kpis import PERIODS, kpi_summary
from storepulse.operators.scorecard import scorecard

KEYS = ("report_date", "store_id")
CARD = (*KEYS, "period", "position", "kpi", "display_name")
STATUS_TEXT = {"met": "target met", "missed": "target missed", "no_data": "no data"}


def changed_statuses(reported: DataFrame, current: DataFrame, targets: DataFrame) -> DataFrame:
    """KPIs whose target status differs between two KPI histories: ``report_date, store_id, changes``.

    A store without figures on one side counts as ``no_data`` there.  ``changes`` has at most six elements, the
    daily ones first.
    """

    def statuses(history: DataFrame, name: str) -> DataFrame:
        cards = scorecard(kpi_summary(history, require_both=False, keys=KEYS), targets, keys=KEYS)
        return cards.select(*CARD, F.col("status").alias(name))

    both = statuses(reported, "reported_status").join(statuses(current, "current_status"), list(CARD), "full")
    both = both.fillna("no_data", ["reported_status", "current_status"]).where("reported_status <> current_status")
    change = F.struct(F.array_position(F.array(*map(F.lit, PERIODS)), F.col("period")).alias("n"), "position", "period", "kpi", "display_name", "reported_status", "current_status")
    return both.groupBy(*KEYS).agg(F.array_sort(F.collect_list(change)).alias("changes"))


def correction_messages(changes: DataFrame, routed: DataFrame, sender: str, signature: str) -> DataFrame:
    """One message per report date and deliverable manager row of ``routed`` whose store is in ``changes``, repeated rows included."""
    managers = routed.where((F.col("audience") == "manager") & F.col("deliverable"))
    store = F.coalesce("store_name", "store_id")
    day = F.date_format("report_date", "MM/dd")

    def words(status):
        return F.element_at(F.create_map(*[F.lit(text) for pair in STATUS_TEXT.items() for text in pair]), status)

    lines = F.transform(
        "changes",
        lambda c: F.concat(
            F.lit("<li>"), html_escape(c["display_name"]), F.when(c["period"] == "daily", " of the day: ").otherwise(" of the year: "),
            words(c["current_status"]), F.lit(", reported as "), words(c["reported_status"]), F.lit("</li>"),
        ),
    )
    body = F.concat(
        F.lit("<html><body><h2>"), html_escape(store), F.lit(", corrected report of "), day,
        F.lit("</h2><p>Sales that arrived late changed these results:</p><ul>"), F.array_join(lines, ""),
        F.lit("</ul><p>"), html_escape(F.lit(signature)), F.lit("</p></body></html>"),
    )
    shown = F.transform("changes", lambda c: F.struct(c["period"].alias("period"), c["kpi"].alias("kpi"), c["reported_status"].alias("reported_status"), c["current_status"].alias("current_status")))
    return changes.join(managers, "store_id").select(
        "report_date", "store_id", F.col("email_out").alias("recipient"), F.lit(sender).alias("sender"),
        F.concat(F.lit("Corrected report "), day, F.lit(" - "), store).alias("subject"), shown.alias("changes"), body.alias("html_body"),
    )
