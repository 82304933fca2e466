"""DataFrame operators: KPIs, rankings, history, data quality and analytics."""
