"""Event-time window counts written the way Spark's own watermark works.

Spark moves the watermark between micro-batches: rows of one micro-batch all
see the watermark left by the previous batches.  Use this form when that batch
granularity is acceptable; :func:`cadence.streaming.jobs.start_program_window_counts`
applies the watermark row by row in arrival order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, ts: str, delay: str = "5 seconds") -> DataFrame:
    """Declare ``ts`` as event time: the watermark trails the largest time seen
    by ``delay``; state older than the watermark is dropped."""
    return df.withWatermark(ts, delay)


def watermarked_distinct_counts(stream: DataFrame, ts: str, size: str, keys: Sequence[str],
                                id_col: str, delay: str = "5 seconds",
                                out: str = "nb_activities") -> DataFrame:
    """Distinct ``id_col`` per tumbling window and keys on a stream, emitted in
    append mode once the watermark passes the window end.

    Streaming queries cannot count distinct values directly, so the count is
    two chained aggregations: first one row per (window, keys, id), which
    ignores repeats, then a count per (window, keys).  A row whose window has
    already closed is dropped by the first aggregation.
    """
    timed = with_event_time(stream, ts, delay)
    per_id = timed.groupBy(F.window(ts, size).alias("window"), *keys, id_col).agg(
        F.count(F.lit(1)).alias("__n"))
    counts = per_id.groupBy("window", *keys).agg(F.count(F.lit(1)).alias(out))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), *keys, out)


def daily_peaks(stream: DataFrame, ts: str, size: str, keys: Sequence[str], id_col: str, counted: Column,
                delay: str = "5 seconds", out: str = "peak_activities") -> DataFrame:
    """Per UTC day and ``keys``, the most distinct ``id_col`` that one window of ``size``
    saw, emitted once when the watermark passes the end of the day.

    Only rows with ``counted`` are counted, but all rows move the watermark."""
    # Naming the event time keeps the filter above the watermark, which sees every row.
    timed = with_event_time(stream, ts, delay).where(F.when(F.col(ts).isNotNull(), counted))
    per_id = timed.groupBy(F.window(ts, size).alias("window"), *keys, id_col).agg(F.count(F.lit(1)).alias("__n"))
    counts = per_id.groupBy("window", *keys).agg(F.count(F.lit(1)).alias("__count"))
    days = counts.groupBy(F.window(F.window_time("window"), "1 day").alias("day"), *keys).agg(F.max("__count").alias(out))
    return days.select(F.to_date("day.start").alias("day"), *keys, out)
