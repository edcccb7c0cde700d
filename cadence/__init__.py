"""Campaign-activity analytics on Spark.

Raw marketing feeds (typed activity events, change-data-capture lead envelopes and
schemaless program records) become keyed clean tables, an enriched activity
dimension, per-program event-time window counts and dashboard metrics.  Every
operator is a plain ``DataFrame -> DataFrame`` function so that batch jobs and
Structured Streaming jobs share the same expressions.
"""

__all__ = ["session", "tables"]
