"""Activity cleaning and the reports built directly on clean activities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.changelog import distinct_arrivals, latest_per_key, signed_changes
from cadence.operators.cleaning import project_activities, valid_activity
from cadence.operators.entities import HIGH_INTENT_TYPES, high_intent
from cadence.operators.intervals import segment_of
from cadence.operators.quality import check_unique

CLEAN_ACTIVITY_COLUMNS = ("activity_id", "lead_id", "activity_type", "primary_attribute_value",
                          "activity_ts", "metadata", "_seq")
PAGE_RANGES = 1024
IMAGE_COLUMNS = ("lead_id", "activity_type", "primary_attribute_value", "activity_ts", "metadata")


def clean_activities(raw: DataFrame) -> DataFrame:
    """Current valid version of every activity.

    A version is valid when type and asset are present (blank text is valid);
    invalid versions are ignored, so a resend without a type leaves the earlier
    version in place.  Among valid versions the last arrival (largest ``_seq``)
    wins, not the latest event time.
    """
    valid = raw.filter(valid_activity())
    latest = latest_per_key(valid, ["activity_id"], [F.col("_seq").desc()])
    return project_activities(latest)


def seq_before(raw: DataFrame, rowtime_before: str) -> Column:
    """Largest arrival position logged before ``rowtime_before`` (UTC text), as a
    scalar subquery."""
    return (raw.filter(F.col("_rowtime") < F.lit(rowtime_before).cast("timestamp"))
            .agg(F.max("_seq")).scalar())


def activities_as_of(raw: DataFrame, upto_seq: Column | int) -> DataFrame:
    """The clean-activity table as it stood once arrival ``upto_seq`` was applied."""
    bound = upto_seq if isinstance(upto_seq, Column) else F.lit(upto_seq)
    return clean_activities(raw.filter(F.col("_seq") <= bound))


def duplicate_activity_ids(raw: DataFrame, key: Sequence[str] = ("activity_id",)) -> DataFrame:
    """Activity ids that occur in more than one raw row, with rows and arrivals."""
    return check_unique(raw, list(key), "_seq")


def high_intent_activities(clean: DataFrame, types: Sequence[str] = HIGH_INTENT_TYPES
                           ) -> DataFrame:
    return clean.select("activity_id", "lead_id", "activity_type",
                        high_intent(F.col("activity_type"), types).alias("is_high_intent"),
                        "activity_ts")


def lead_high_intent_counts(flagged: DataFrame) -> DataFrame:
    """Per lead: activities, high-intent activities and the latest activity time.
    A hot lead is combined map-side before the shuffle."""
    return flagged.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("nb_activities"),
        F.count_if("is_high_intent").alias("nb_high_intent"),
        F.max("activity_ts").alias("last_activity_ts"))


def activity_change_feed(raw: DataFrame, segments: int | None = None) -> DataFrame:
    """Signed change feed of the clean-activity table (see
    :func:`cadence.operators.changelog.signed_changes`)."""
    versions = distinct_arrivals(raw.filter(valid_activity()))
    versions = versions.withColumnRenamed("timestamp", "activity_ts")
    return signed_changes(versions, ["activity_id"], "_seq", list(IMAGE_COLUMNS), segments)


def page_rows(df: DataFrame, order: Sequence[str], offset: int, size: int, sort_at_most: int = 1_000_000) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of ``df`` in ``order`` with their 1-based ``position``.

    ``order`` starts with a whole-number column without nulls.  Rows are counted per range
    of it, and the ranges that hold the page are counted again in finer ones, until at most
    ``sort_at_most`` rows (or twice the page, or one value) are left.  Only these are sorted, so a
    page far down costs no more than the first.  Each pass reads ``df`` again: give a stored
    table."""
    key, part, before = F.col(order[0]), df, 0
    low, high = df.agg(F.min(key), F.max(key)).first()
    while low is not None:
        width = max(1, -(-(high - low + 1) // PAGE_RANGES))
        number = F.floor((key - low) / width)
        held, left = [], 0
        for row in sorted(part.groupBy(number.alias("range")).count().collect()):
            if before + row["count"] <= offset and not held:
                before += row["count"]
            elif not held or before + left < offset + size:
                held.append(row["range"])
                left += row["count"]
        if not held:                                     # the table ends before the page
            return df.limit(0).select(F.lit(0).cast("bigint").alias("position"), *df.columns)
        wider = (low, high)
        low, high = low + held[0] * width, min(high, low + (held[-1] + 1) * width - 1)
        part = df.where(key.between(low, high))
        if left <= max(sort_at_most, 2 * size) or (low, high) == wider:
            break
    position = (F.row_number().over(Window.orderBy(*order)) + before).cast("bigint")
    return part.select(position.alias("position"), *df.columns).where(F.col("position").between(offset + 1, offset + size))


def lead_engagement_windows(flagged: DataFrame, size: str = "4 hours") -> DataFrame:
    """Per lead and tumbling window: clean activities and how many are high
    intent.  Partial aggregation combines a hot lead's rows before the shuffle."""
    w = F.window("activity_ts", size)
    grouped = flagged.groupBy("lead_id", w.alias("__w")).agg(
        F.count(F.lit(1)).alias("nb_activities"),
        F.count_if("is_high_intent").alias("nb_high_intent"))
    return grouped.select("lead_id", F.col("__w.start").alias("window_start"),
                          F.col("__w.end").alias("window_end"), "nb_activities", "nb_high_intent")


def lead_sessions(activities: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions of each lead: a new one begins where the lead was inactive for more than
    ``minutes``.

    Activities within one slot of ``minutes`` always share a session, so they are added up
    first; what is ordered per lead grows with the time covered, not with its activities."""
    lead, in_order = ["lead_id"], Window.partitionBy("lead_id").orderBy("slot")
    slots = activities.groupBy(*lead, segment_of("activity_ts", minutes * 60).alias("slot")).agg(
        F.min("activity_ts").alias("first"), F.max("activity_ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.count_if(high_intent(F.col("activity_type"))).alias("high"),
        F.min_by("primary_attribute_value", F.struct("activity_ts", "activity_id")).alias("entry"))
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL {minutes} MINUTES"), F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy(*lead, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("nb_activities"),
        F.sum("high").alias("nb_high_intent"), F.min_by("entry", "first").alias("entry_asset")).drop("session")
