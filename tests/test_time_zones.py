"""Results do not depend on the session time zone: timestamps are zone-less."""

from __future__ import annotations

from storepulse import jobs
from tests.helpers import tables_dir


def test_results_are_the_same_in_every_session_time_zone(spark):
    folder = tables_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([
                sorted(map(str, job(spark, folder).collect()))
                for job in (jobs.period_kpis, jobs.late_arrivals, jobs.late_line_restatement)
            ])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r == results[0] for r in results)
