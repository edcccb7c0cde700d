"""Event-time lateness: which activity rows a watermarked stream would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.changelog import distinct_arrivals, running_max_before
from cadence.operators.cleaning import program_ref, valid_activity

WINDOW = "4 hours"
DELAY = "5 seconds"


def counted_rows(raw: DataFrame) -> DataFrame:
    """Rows a per-program window count uses: valid activity with an integer
    program reference."""
    return raw.filter(valid_activity() & program_ref().isNotNull())


def with_watermark_at_arrival(raw: DataFrame, delay: str = DELAY,
                              segments: int | None = None) -> DataFrame:
    """One row per arrival with ``watermark``: the largest event time among
    earlier arrivals minus ``delay`` (null for the first arrival).  Computed as
    a parallel prefix scan over arrival order."""
    rows = distinct_arrivals(raw)
    scanned = running_max_before(rows, "_seq", "timestamp", "__max_before", segments)
    return scanned.withColumn(
        "watermark", F.col("__max_before") - F.expr(f"INTERVAL {delay}")).drop("__max_before")


def late_activity_audit(raw: DataFrame, size: str = WINDOW, delay: str = DELAY,
                        segments: int | None = None) -> DataFrame:
    """Counted rows whose window had already closed when they arrived."""
    marked = with_watermark_at_arrival(raw, delay, segments)
    w = F.window("timestamp", size)
    late = counted_rows(marked).select("_seq", "activity_id", "timestamp",
                                       w["start"].alias("window_start"),
                                       w["end"].alias("window_end"), "watermark")
    return late.filter(F.col("window_end") <= F.col("watermark"))


def closed_window_counts(raw: DataFrame, size: str = WINDOW, delay: str = DELAY,
                         segments: int | None = None) -> DataFrame:
    """What an append-mode watermarked stream emits: distinct activities per
    window and program over rows that were not late, for windows closed by the
    final watermark (largest event time minus ``delay``)."""
    marked = counted_rows(with_watermark_at_arrival(raw, delay, segments))
    w = F.window("timestamp", size)
    rows = marked.select("activity_id", "timestamp", program_ref().alias("program_id"),
                         w["start"].alias("window_start"), w["end"].alias("window_end"),
                         "watermark")
    on_time = rows.filter(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    final_wm = raw.agg(F.max("timestamp") - F.expr(f"INTERVAL {delay}")).scalar()
    counts = on_time.groupBy("window_start", "window_end", "program_id").agg(
        F.count_distinct("activity_id").alias("nb_activities"))
    return counts.filter(F.col("window_end") <= final_wm)
