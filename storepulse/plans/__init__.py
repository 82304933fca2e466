"""Report plans: KPI tables, report messages, the outbox and the daily job."""
