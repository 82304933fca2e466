"""Report recipients: who receives which report.

A recipient row names a store (or ``BOARD`` for the board of directors), a
manager and an address.  Rows are split into managers and board, greeted by
first name, and marked deliverable when they have an address and, for
managers, a store of the store list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.text import first_name, redirect_address, placeholder_pattern
from storepulse.sources.workbook_table import read_workbook_rows

BOARD = "BOARD"
RECIPIENT_FIELDS = {"store_id": "string", "manager": "string", "email": "string"}


def read_recipients_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Managers and board from a workbook with the headers Store ID, Manager and Email, repeats kept."""
    return read_workbook_rows(spark, path, RECIPIENT_FIELDS)


def recipients_ingest(recipients: DataFrame, stores: DataFrame) -> DataFrame:
    """Recipient rows with ``audience``, ``first_name``, ``store_known`` and ``deliverable``."""
    known = stores.select("store_id").distinct().withColumn("_known", F.lit(True))
    is_board = F.col("store_id") == F.lit(BOARD)
    joined = recipients.join(known, "store_id", "left")
    store_known = F.coalesce(F.col("_known"), F.lit(False)) & ~is_board
    return joined.select(
        "store_id",
        "manager",
        "email",
        F.when(is_board, "board").otherwise("manager").alias("audience"),
        first_name("manager").alias("first_name"),
        store_known.alias("store_known"),
        (F.col("email").isNotNull() & (is_board | store_known)).alias("deliverable"),
    )


def recipient_routing(
    recipients: DataFrame,
    stores: DataFrame,
    summary: DataFrame,
    redirect: str | None = None,
    placeholder_domain: str = "address.example",
) -> DataFrame:
    """One row per recipient with the address to use and the store's context.

    With ``redirect`` (``LOCAL@DOMAIN``), placeholder addresses
    ``email+TAG@<placeholder_domain>`` become ``LOCAL+TAG@DOMAIN``; other
    addresses, board rows included, are unchanged.  ``has_kpis`` tells whether
    the store has KPIs for the report date (a row of ``summary``).
    """
    ingested = recipients_ingest(recipients, stores)
    names = stores.select("store_id", "store_name")
    with_kpis = summary.select("store_id").distinct().withColumn("has_kpis", F.lit(True))
    email_out = redirect_address("email", redirect, placeholder_domain)
    redirected = (
        F.col("email").rlike(placeholder_pattern(placeholder_domain)) if redirect else F.lit(False)
    )
    return (
        ingested.join(names, "store_id", "left")
        .join(with_kpis, "store_id", "left")
        .select(
            "store_id",
            "manager",
            "email",
            email_out.alias("email_out"),
            F.coalesce(redirected, F.lit(False)).alias("redirected"),
            "audience",
            "first_name",
            "store_name",
            "deliverable",
            F.coalesce(F.col("has_kpis"), F.lit(False)).alias("has_kpis"),
        )
    )


RECIPIENTS_INGEST_SQL = """
SELECT r.store_id, r.manager, r.email,
       CASE WHEN r.store_id = 'BOARD' THEN 'board' ELSE 'manager' END AS audience,
       split_part(r.manager, ' ', 1) AS first_name,
       (s.store_id IS NOT NULL AND r.store_id <> 'BOARD') AS store_known,
       (r.email IS NOT NULL AND (r.store_id = 'BOARD' OR s.store_id IS NOT NULL)) AS deliverable
FROM recipients r LEFT JOIN (SELECT DISTINCT store_id FROM stores) s ON r.store_id = s.store_id
"""

RECIPIENT_ROUTING_SQL = """
WITH i AS (""" + RECIPIENTS_INGEST_SQL + """),
k AS (SELECT DISTINCT store_id FROM (${kpi_summary_all}))
SELECT i.store_id, i.manager, i.email, i.email AS email_out, false AS redirected, i.audience,
       i.first_name, s.store_name, i.deliverable, k.store_id IS NOT NULL AS has_kpis
FROM i LEFT JOIN stores s ON i.store_id = s.store_id
LEFT JOIN k ON i.store_id = k.store_id
"""
