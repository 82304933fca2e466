"""Report rendering: KPI tables, manager and board messages, and the outbox.

Messages are rows, rendered with column expressions: one plan produces every
manager's message, with no loop over stores on the driver.  Every text taken
from the data is HTML-escaped before it enters markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, as_date, file_date, month_day, subject_date
from storepulse.functions.text import currency_text, html_escape, integer_text, or_na
from storepulse.operators.scorecard import scorecard

TITLES = {"daily": ("Daily Values", "Day Value"), "ytd": ("YTD Values", "Year Value")}
BOARD_FOLDER = "board_of_directors"
MET, NOT_MET = "&#10003;", "&#10007;"  # check mark and cross

OUTBOX_COLUMNS = (
    "report_date", "audience", "store_id", "recipient", "sender", "subject", "html_body",
    "attachments", "missing_attachments",
)


def _formatted(value: Column, kind: Column) -> Column:
    text = F.when(kind == "currency", currency_text(value)).otherwise(integer_text(value))
    return or_na(text)


def kpi_tables(cards: DataFrame) -> DataFrame:
    """One HTML KPI table per store and period from scorecard rows.

    Each table holds the three KPIs in position order with value, target and a
    green marker when met, red otherwise.  The per-table group has exactly
    three rows, so collecting it is bounded.
    """
    cell = F.struct(
        F.col("position"),
        F.col("display_name").alias("name"),
        _formatted(F.col("value"), F.col("kind")).alias("value_text"),
        _formatted(F.col("target"), F.col("kind")).alias("target_text"),
        F.col("status"),
    )
    grouped = cards.groupBy("store_id", "period").agg(F.array_sort(F.collect_list(cell)).alias("_cells"))
    cells = F.transform(
        "_cells",
        lambda c: F.struct(
            c["name"].alias("name"),
            c["value_text"].alias("value_text"),
            c["target_text"].alias("target_text"),
            c["status"].alias("status"),
        ),
    )
    title = F.when(F.col("period") == "daily", TITLES["daily"][0]).otherwise(TITLES["ytd"][0])
    header = F.when(F.col("period") == "daily", TITLES["daily"][1]).otherwise(TITLES["ytd"][1])
    row_html = F.transform(
        "cells",
        lambda c: F.concat(
            F.lit("<tr><td>"), html_escape(c["name"]),
            F.lit("</td><td>"), html_escape(c["value_text"]),
            F.lit("</td><td>"), html_escape(c["target_text"]),
            F.when(c["status"] == "met", F.lit(f'</td><td style="color:green">{MET}')).otherwise(F.lit(f'</td><td style="color:red">{NOT_MET}')),
            F.lit("</td></tr>"),
        ),
    )
    html = F.concat(
        F.lit("<section><h3>"),
        html_escape(F.col("title")),
        F.lit('</h3><table class="kpis">'
              "<thead><tr><th>Indicator</th><th>"),
        html_escape(F.col("value_header")),
        F.lit("</th><th>Target</th><th>Scenario</th></tr></thead><tbody>"),
        F.array_join(row_html, ""),
        F.lit("</tbody></table></section>"),
    )
    return (
        grouped.select("store_id", "period", title.alias("title"), header.alias("value_header"),
                       cells.alias("cells"))
        .withColumn("html", html)
    )


def store_tables(store_ids: DataFrame, summary: DataFrame, targets: DataFrame) -> DataFrame:
    """Daily and ytd table HTML per store id, with ``n/a`` values for missing KPIs."""
    wide = store_ids.select("store_id").distinct().join(summary, "store_id", "left")
    tables = kpi_tables(scorecard(wide, targets))
    return tables.groupBy("store_id").agg(
        F.max(F.when(F.col("period") == "daily", F.col("html"))).alias("daily_html"),
        F.max(F.when(F.col("period") == "ytd", F.col("html"))).alias("ytd_html"),
    )


def store_attachment(slug: Column, as_of: DateLike) -> Column:
    """``<slug>/<slug>_YYYY_MM_DD_sales.xlsx``."""
    return F.concat(slug, F.lit("/"), slug, F.lit(f"_{file_date(as_of)}_sales.xlsx"))


def board_attachments(as_of: DateLike) -> list[str]:
    d = file_date(as_of)
    return [f"{BOARD_FOLDER}/daily_ranking_{d}.xlsx", f"{BOARD_FOLDER}/ytd_ranking_{d}.xlsx"]


def manager_messages(
    routed: DataFrame,
    summary: DataFrame,
    targets: DataFrame,
    slugs: DataFrame,
    as_of: DateLike,
    sender: str,
    signature: str,
) -> DataFrame:
    """One report message per deliverable manager row of ``routed``, repeated rows included."""
    as_of = as_date(as_of)
    deliverable = routed.where((F.col("audience") == "manager") & F.col("deliverable"))
    managers = deliverable.select("store_id", "email_out", "first_name", "store_name")
    tables = store_tables(managers, summary, targets)
    store_label = F.coalesce(F.col("store_name"), F.col("store_id"))
    body = F.concat(
        F.lit("<html><body><p>Hello "),
        html_escape(F.coalesce(F.col("first_name"), F.lit(""))),
        F.lit("</p><h2>"),
        html_escape(store_label),
        F.lit(f", {month_day(as_of)}</h2>"),
        F.col("daily_html"),
        F.col("ytd_html"),
        F.lit("<p>All sale lines of this year are in the attached workbook.</p><p>"),
        html_escape(F.lit(signature)),
        F.lit("</p></body></html>"),
    )
    return (
        managers.join(tables, "store_id", "left")
        .join(slugs.select("store_id", "slug"), "store_id", "left")
        .select(
            "store_id",
            F.col("email_out").alias("recipient"),
            F.lit(sender).alias("sender"),
            F.concat(F.lit(f"OnePage {subject_date(as_of)} - "), store_label).alias("subject"),
            body.alias("html_body"),
            store_attachment(F.col("slug"), as_of).alias("attachment"),
        )
    )


def board_message(
    routed: DataFrame,
    extremes: DataFrame,
    as_of: DateLike,
    sender: str,
    signature: str,
) -> DataFrame:
    """At most one message: the best and worst store per period, to the board.

    The board address is the smallest non-null one among ``BOARD`` rows.  Both
    inputs are reduced to one row before they meet, on a constant key.
    """
    as_of = as_date(as_of)
    board = (
        routed.where((F.col("audience") == "board") & F.col("email").isNotNull())
        .agg(F.min("email_out").alias("recipient"))
        .where(F.col("recipient").isNotNull())
        .withColumn("_one", F.lit(1))
    )

    def field(period: str, which: str, col: str) -> Column:
        return F.max(F.when(F.col("period") == period, F.col(f"{which}_{col}")))

    aggs = []
    for period in ("daily", "ytd"):
        for which in ("best", "worst"):
            aggs.append(field(period, which, "store_name").alias(f"{period}_{which}_name"))
            aggs.append(field(period, which, "store_id").alias(f"{period}_{which}_id"))
            aggs.append(field(period, which, "revenue").alias(f"{period}_{which}_rev"))
    one = extremes.agg(*aggs).withColumn("_one", F.lit(1))
    texts = {}
    for period in ("daily", "ytd"):
        for which in ("best", "worst"):
            name = F.coalesce(F.col(f"{period}_{which}_name"), F.col(f"{period}_{which}_id"))
            texts[f"{period}_{which}"] = or_na(name)
            texts[f"{period}_{which}_revenue"] = or_na(currency_text(F.col(f"{period}_{which}_rev")))

    def row(period: str, which: str) -> list[Column]:
        key = f"{period}_{which}"
        return [F.lit(f"<tr><td>{which}</td><td>"), html_escape(F.col(key)), F.lit("</td><td>"), html_escape(F.col(f"{key}_revenue")), F.lit("</td></tr>")]

    body = F.concat(
        F.lit(f"<html><body><h2>Store revenue, {month_day(as_of)}</h2><table><tr><th colspan=\"3\">Day</th></tr>"),
        *row("daily", "best"),
        *row("daily", "worst"),
        F.lit(f"<tr><th colspan=\"3\">{as_of.year} to date</th></tr>"),
        *row("ytd", "best"),
        *row("ytd", "worst"),
        F.lit("</table><p>Both complete rankings are attached as workbooks.</p><p>"),
        html_escape(F.lit(signature)),
        F.lit("</p></body></html>"),
    )
    attachments = F.array(*[F.lit(a) for a in board_attachments(as_of)])
    return (
        board.join(one, "_one")
        .select("recipient", *[v.alias(k) for k, v in texts.items()])
        .select(
            "recipient",
            F.lit(sender).alias("sender"),
            F.lit(f"Daily and YTD Store Revenue Rankings - {subject_date(as_of)}").alias("subject"),
            "daily_best", "daily_best_revenue", "daily_worst", "daily_worst_revenue",
            "ytd_best", "ytd_best_revenue", "ytd_worst", "ytd_worst_revenue",
            body.alias("html_body"),
            attachments.alias("attachments"),
        )
    )


def daily_outbox(managers: DataFrame, board: DataFrame, as_of: DateLike) -> DataFrame:
    """All messages of one report date as outbox rows, managers and board together."""
    as_of = as_date(as_of)
    empty = F.array().cast("array<string>")
    manager_rows = managers.select(
        F.lit(as_of).alias("report_date"),
        F.lit("manager").alias("audience"),
        "store_id",
        "recipient",
        "sender",
        "subject",
        "html_body",
        F.array("attachment").alias("attachments"),
        empty.alias("missing_attachments"),
    )
    board_rows = board.select(
        F.lit(as_of).alias("report_date"),
        F.lit("board").alias("audience"),
        F.lit(None).cast("string").alias("store_id"),
        "recipient",
        "sender",
        "subject",
        "html_body",
        "attachments",
        empty.alias("missing_attachments"),
    )
    return manager_rows.unionByName(board_rows)


# Statements of the structured parts of the results (all but the free-form HTML);
# ``$$`` is a literal dollar sign once the parameters are filled in.
KPI_TABLE_CELLS_SQL = """
WITH c AS (${scorecard})
SELECT store_id, period,
       CASE WHEN period = 'daily' THEN 'Daily Values' ELSE 'YTD Values' END AS title,
       CASE WHEN period = 'daily' THEN 'Day Value' ELSE 'Year Value' END AS value_header,
       list({'name': display_name,
             'value_text': CASE WHEN value IS NULL THEN 'n/a'
                                WHEN kind = 'currency' THEN '$$' || format('{:,.2f}', value)
                                ELSE CAST(CAST(trunc(value) AS BIGINT) AS VARCHAR) END,
             'target_text': CASE WHEN target IS NULL THEN 'n/a'
                                 WHEN kind = 'currency' THEN '$$' || format('{:,.2f}', CAST(target AS DOUBLE))
                                 ELSE CAST(CAST(trunc(target) AS BIGINT) AS VARCHAR) END,
             'status': status} ORDER BY position) AS cells
FROM c GROUP BY store_id, period
"""

BOARD_MESSAGE_FIELDS_SQL = """
WITH b AS (${best_worst_store}),
r AS (SELECT min(email) AS recipient FROM recipients WHERE store_id = 'BOARD' AND email IS NOT NULL),
one AS (
  SELECT
    max(CASE WHEN period = 'daily' THEN coalesce(best_store_name, best_store_id) END) AS db,
    max(CASE WHEN period = 'daily' THEN best_revenue END) AS dbr,
    max(CASE WHEN period = 'daily' THEN coalesce(worst_store_name, worst_store_id) END) AS dw,
    max(CASE WHEN period = 'daily' THEN worst_revenue END) AS dwr,
    max(CASE WHEN period = 'ytd' THEN coalesce(best_store_name, best_store_id) END) AS yb,
    max(CASE WHEN period = 'ytd' THEN best_revenue END) AS ybr,
    max(CASE WHEN period = 'ytd' THEN coalesce(worst_store_name, worst_store_id) END) AS yw,
    max(CASE WHEN period = 'ytd' THEN worst_revenue END) AS ywr
  FROM b)
SELECT r.recipient, '${sender}' AS sender,
       'Daily and YTD Store Revenue Rankings - ${subject_date}' AS subject,
       coalesce(db, 'n/a') AS daily_best, coalesce('$$' || format('{:,.2f}', CAST(dbr AS DOUBLE)), 'n/a') AS daily_best_revenue,
       coalesce(dw, 'n/a') AS daily_worst, coalesce('$$' || format('{:,.2f}', CAST(dwr AS DOUBLE)), 'n/a') AS daily_worst_revenue,
       coalesce(yb, 'n/a') AS ytd_best, coalesce('$$' || format('{:,.2f}', CAST(ybr AS DOUBLE)), 'n/a') AS ytd_best_revenue,
       coalesce(yw, 'n/a') AS ytd_worst, coalesce('$$' || format('{:,.2f}', CAST(ywr AS DOUBLE)), 'n/a') AS ytd_worst_revenue,
       '${board_attachments}' AS attachments
FROM r, one WHERE r.recipient IS NOT NULL
"""


def with_checked_attachments(outbox: DataFrame, manifest: DataFrame) -> DataFrame:
    """Split each message's attachments into files found in ``manifest`` and missing ones, both in listed order.

    Every message stays, repeated ones too, even with all files missing.  Each distinct list is checked once: its paths
    are matched against the manifest and gathered again, a few per list.
    """
    written = manifest.select("path").distinct().withColumn("_found", F.lit(True))
    lists = outbox.select("attachments").distinct()
    matched = lists.select("attachments", F.posexplode_outer("attachments").alias("_pos", "path")).join(written, "path", "left")
    item = F.struct("_pos", "path", F.coalesce(F.col("_found"), F.lit(False)).alias("found"))
    grouped = matched.groupBy(F.col("attachments").alias("_listed")).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    present = F.transform(F.filter("_items", lambda x: x["found"] & x["path"].isNotNull()), lambda x: x["path"])
    missing = F.transform(F.filter("_items", lambda x: ~x["found"] & x["path"].isNotNull()), lambda x: x["path"])
    checked = grouped.select("_listed", present.alias("_present"), missing.alias("_missing"))
    joined = outbox.join(checked, F.col("attachments").eqNullSafe(F.col("_listed")), "left")
    return joined.withColumns({"attachments": F.col("_present"), "missing_attachments": F.col("_missing")}).select(*OUTBOX_COLUMNS)


def attachment_check(outbox: DataFrame, manifest: DataFrame) -> DataFrame:
    """Who gets each message, with its attachments that were written and those that are missing."""
    return with_checked_attachments(outbox, manifest).select("audience", "store_id", "recipient", "attachments", "missing_attachments")
