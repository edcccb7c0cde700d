"""Per-program event-time window counts built on the activity dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.changelog import latest_per_key
from cadence.operators.metrics import tumbling_approx_count, tumbling_distinct_count

FACT_WINDOW = "4 hours"
FACT_COLUMNS = ("window_start", "window_end", "program_id", "program_name", "nb_activities")


def _name() -> F.Column:
    return F.coalesce(F.col("program_name"), F.lit("UNKNOWN")).alias("program_name")


def program_activity_fact(dimension: DataFrame, size: str = FACT_WINDOW) -> DataFrame:
    """Distinct activities per program in each tumbling window of ``size``.

    The dimension holds each activity once, so the distinct count is a row
    count and needs a single partially-aggregated shuffle."""
    return tumbling_distinct_count(dimension, "activity_ts", size, ["program_id", _name()],
                                   "activity_id", ids_unique=True).select(*FACT_COLUMNS)


def fact_by_name(fact: DataFrame) -> DataFrame:
    """The fact keyed by window and program name: among programs sharing a name
    in a window, the highest program id is kept and the others dropped."""
    return latest_per_key(fact, ["window_start", "program_name"],
                          [F.col("program_id").desc()]).select(*FACT_COLUMNS)


def channel_window_counts(dimension: DataFrame, size: str = FACT_WINDOW) -> DataFrame:
    """Distinct activities and programs per program channel and window."""
    grouped = dimension.groupBy(F.window("activity_ts", size).alias("__w"), "program_channel").agg(
        F.count(F.lit(1)).alias("nb_activities"),
        F.count_distinct("program_id").alias("nb_programs"))
    return grouped.select(F.col("__w.start").alias("window_start"),
                          F.col("__w.end").alias("window_end"), "program_channel",
                          "nb_activities", "nb_programs")


def window_counts_with_unknown(activities: DataFrame, programs: DataFrame,
                               size: str = FACT_WINDOW) -> DataFrame:
    """Window counts for every referenced integer program id; ids without a
    clean program are labelled 'UNKNOWN'."""
    from cadence.plans.dimension import with_program_ref
    refs = with_program_ref(activities).filter(F.col("program_id").isNotNull())
    names = programs.select("program_id", F.col("name").alias("program_name"))
    labelled = refs.join(names, "program_id", "left")
    return tumbling_distinct_count(labelled, "activity_ts", size, ["program_id", _name()],
                                   "activity_id", ids_unique=True).select(*FACT_COLUMNS)


def approx_program_window_counts(dimension: DataFrame, size: str = FACT_WINDOW) -> DataFrame:
    """Sketch-based distinct activities per program and window (bounded memory)."""
    return tumbling_approx_count(dimension, "activity_ts", size, ["program_id", _name()],
                                 "activity_id").select(
        "window_start", "window_end", "program_id", "program_name", "nb_activities_est")


def channel_monthly_mix(activity_programs: DataFrame) -> DataFrame:
    """Per UTC month and program channel: activities and their share of the
    month's activities.  The share divides by a per-month total computed over
    the already aggregated rows."""
    from pyspark.sql import Window
    counts = activity_programs.groupBy(
        F.date_format("activity_ts", "yyyy-MM").alias("month"), "program_channel").agg(
        F.count(F.lit(1)).alias("nb_activities"))
    total = F.sum("nb_activities").over(Window.partitionBy("month"))
    return counts.select("month", "program_channel", "nb_activities",
                         (F.col("nb_activities") / total).alias("share"))
