"""Structured Streaming jobs over sale lines arriving in load order.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and restarted from where it stopped without losing or doubling a
line.  Sinks are either Spark's file sink (exactly-once through its commit
log) or ``foreachBatch`` writers that store each micro-batch under its own
batch id, so a replayed batch replaces its own output instead of adding to it.
"""
