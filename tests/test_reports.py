"""KPI tables and report messages."""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.functions.dates import as_date, subject_date, year_start
from storepulse.operators import kpis, ranking, scorecard
from storepulse.plans import reports
from storepulse.sources.recipients import recipient_routing
from storepulse.sqltext import render
from tests.fixtures import AS_OF, Edge
from tests.helpers import assert_same_rows, data_root


class Balance(HTMLParser):
    VOID = {"br", "meta", "img", "hr"}

    def __init__(self):
        super().__init__()
        self.stack, self.ok, self.text = [], True, []

    def handle_starttag(self, tag, attrs):
        if tag not in self.VOID:
            self.stack.append(tag)

    def handle_endtag(self, tag):
        if not self.stack or self.stack.pop() != tag:
            self.ok = False

    def handle_data(self, data):
        self.text.append(data)


def balanced(html: str) -> tuple[bool, str]:
    parser = Balance()
    parser.feed(html)
    parser.close()
    return parser.ok and not parser.stack, "".join(parser.text)


def _sql_params():
    as_of = as_date(jobs.DEFAULTS["asOf"])
    p = {"as_of": as_of.isoformat(), "year_start": year_start(as_of).isoformat(), "sender": jobs.DEFAULTS["sender"],
         "subject_date": subject_date(as_of), "board_attachments": ""}
    p["period_kpis"] = render(kpis.PERIOD_KPIS_SQL, **p)
    p["kpi_summary_all"] = render(kpis.KPI_SUMMARY_ALL_SQL, **p)
    p["scorecard"] = render(scorecard.SCORECARD_SQL, **p)
    p["store_ranking"] = render(ranking.STORE_RANKING_SQL, **p)
    p["best_worst_store"] = render(ranking.BEST_WORST_STORE_SQL, **p)
    return p


def test_kpi_table_cells_match_reference_sql(spark):
    tables = f"{data_root()}/sf0.01"
    df = jobs.kpi_tables(spark, tables).drop("html")
    assert_same_rows(df, tables, render(reports.KPI_TABLE_CELLS_SQL, **_sql_params()))


def test_board_message_fields_match_reference_sql(spark):
    tables = f"{data_root()}/sf0.01"
    df = jobs.board_message(spark, tables).drop("html_body", "attachments")
    assert_same_rows(df, tables, render(reports.BOARD_MESSAGE_FIELDS_SQL, **_sql_params()).replace(
        ",\n       '' AS attachments", ""))


def test_tables_are_balanced_and_escaped(spark):
    e = Edge(spark)
    summary = kpis.kpi_summary(kpis.period_kpis(e.receipt_lines, e.products, AS_OF), require_both=False)
    tables = {(r["store_id"], r["period"]): r for r in reports.kpi_tables(scorecard.scorecard(summary, e.targets)).collect()}
    s01 = tables[("S01", "daily")]
    assert [(c["name"], c["value_text"], c["target_text"], c["status"]) for c in s01["cells"]] == [
        ("Revenue", "$1,000.00", "$1,000.00", "met"),
        ("Distinct Products", "4", "4", "met"),
        ("Avg Ticket", "$500.00", "$500.00", "met"),
    ]
    s03 = tables[("S03", "daily")]
    assert [c["value_text"] for c in s03["cells"]] == ["n/a", "n/a", "n/a"]
    assert all(c["status"] == "no_data" for c in s03["cells"])
    for row in tables.values():
        ok, _ = balanced(row["html"])
        assert ok


def test_board_message_without_board_row(spark):
    e = Edge(spark, recipients=[("S01", "Alex North", "email+alex@address.example")])
    k = kpis.period_kpis(e.receipt_lines, e.products, AS_OF)
    routed = recipient_routing(e.recipients, e.stores, kpis.kpi_summary(k, False))
    board = reports.board_message(routed, ranking.best_worst_store(ranking.store_ranking(k, e.stores)), AS_OF, "me", "T")
    assert board.count() == 0


def test_board_message_names_extremes_and_na_for_empty_day(spark):
    e = Edge(spark)
    day = as_date("2024-03-14")
    k = kpis.period_kpis(e.receipt_lines, e.products, day)
    routed = recipient_routing(e.recipients, e.stores, kpis.kpi_summary(k, False))
    board = reports.board_message(routed, ranking.best_worst_store(ranking.store_ranking(k, e.stores)), day, "me", "T")
    row = board.first()
    assert row["daily_best"] == "n/a" and row["daily_best_revenue"] == "n/a"
    assert row["ytd_best"] == "Old Mill" and row["ytd_best_revenue"] == "$800.00"
    assert row["ytd_worst"] == "North Gate" and row["ytd_worst_revenue"] == "$150.00"
    assert balanced(row["html_body"])[0]
    assert board.where(F.size("attachments") == 2).count() == 1
