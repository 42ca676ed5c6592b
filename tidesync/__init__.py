"""Incremental entity sync of a web shop's tables on Apache Spark.

See ``tidesync.jobs`` for runnable jobs and ``tidesync.plans.cycle`` for the sync cycle.
"""
