"""Structured Streaming jobs.

Most jobs must count each row exactly once however late it arrives, and must handle skew where one series dominates.
They therefore keep their state in partitioned tables and reuse the batch operators inside ``foreachBatch``. Every
micro-batch step is idempotent. Operators that use Spark's state store are in :mod:`watchloom.streaming.stateful`.
"""
