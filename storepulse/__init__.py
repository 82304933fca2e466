"""storepulse: retail KPI reporting on Spark.

From sale lines, a product catalog, a store list, report recipients and KPI
targets, the package computes each store's revenue, product diversity and
average ticket for a report day and for the year to date, scores them against
targets, ranks the stores, and produces dated snapshots, per-store workbooks
and an outbox of HTML report messages for store managers and the board.

Every operator takes and returns Spark DataFrames, so the same code serves a
handful of stores or a very large chain.  Sub-packages:

* ``functions`` - column expressions (dates, text, HTML, headers).
* ``sources``   - readers and ingest jobs (tables, CSV, workbooks, sale lines).
* ``operators`` - KPI, ranking, history, quality and analytics operators.
* ``plans``     - report rendering and the whole daily job.
* ``sinks``     - dated snapshots, workbook export and the outbox table.
* ``streaming`` - Structured Streaming versions of ingest and KPIs.
* ``jobs``      - one entry point per named report, taking (spark, tables_dir).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
