"""Sinks: dated snapshots, workbook files and the outbox table."""
