"""Readers and ingest jobs: sale lines, catalog, recipients, store CSV and workbooks."""
