"""The whole daily run on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storepulse.plans import daily_job
from storepulse.sources.recipients import recipients_ingest
from storepulse.tables import Tables

AS_OF = "2024-11-29"


def test_daily_run_on_odd_tables(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    inputs = daily_job.Inputs(t.receipt_lines, t.products, t.stores, t.recipients, t.targets)
    out = str(tmp_path)
    rows = daily_job.run_daily(inputs, AS_OF, out, "me@example.org", "Team").collect()
    managers = [r for r in rows if r["audience"] == "manager"]
    boards = [r for r in rows if r["audience"] == "board"]
    deliverable = recipients_ingest(t.recipients, t.stores).where((F.col("audience") == "manager") & F.col("deliverable"))
    # One message per recipient row; repeated rows get repeated messages.
    assert sorted((r["store_id"], r["recipient"]) for r in managers) == sorted(map(tuple, deliverable.select("store_id", "email").collect()))
    assert len(boards) <= 1
    for r in rows:
        assert r["subject"] and r["html_body"]
        for path in r["attachments"]:
            assert os.path.isfile(os.path.join(out, path)), path
        for path in r["missing_attachments"]:
            assert not os.path.isfile(os.path.join(out, path)), path
        if r["audience"] == "manager":
            assert len(r["attachments"]) + len(r["missing_attachments"]) == 1
        else:
            assert len(r["attachments"]) == 2
    again = daily_job.run_daily(inputs, AS_OF, out, "me@example.org", "Team").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
