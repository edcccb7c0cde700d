"""Lead cleaning from change-data-capture envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.changelog import distinct_arrivals, latest_per_key
from cadence.operators.cleaning import lead_checks, unwrap_cdc, valid_lead
from cadence.operators.entities import display_name
from cadence.operators.intervals import as_of_join, with_next_time
from cadence.operators.metrics import exact_median

LEAD_COLUMNS = ("m_id", "email", "first_name", "last_name", "lead_score", "status",
                "attributes", "created_at")


def lead_versions(raw: DataFrame) -> DataFrame:
    """Every envelope (once per arrival) as a typed lead version with ``valid``.

    Envelopes are unwrapped in the scan tasks and redeliveries collapse after
    that; the aggregation also keeps the JSON work out of the stage that sorts
    versions for ranking."""
    versions = distinct_arrivals(unwrap_cdc(raw))
    return versions.withColumn("valid", valid_lead())


def newest_versions(versions: DataFrame) -> DataFrame:
    """Newest version per integer ``m_id``: largest ``source_ts_ms`` (null
    lowest), ties to the later arrival.  Op codes are not consulted."""
    # Ranked before the null-id filter: versions without an integer id share one
    # group that the partial group limit shrinks to a row per task.
    newest = latest_per_key(versions, ["m_id"], [F.col("source_ts_ms").desc_nulls_last(),
                                                 F.col("_seq").desc()])
    return newest.filter(F.col("m_id").isNotNull())


def clean_leads(raw: DataFrame, deletes: str = "keep") -> DataFrame:
    """Current version of each lead, kept only if that newest version is valid.

    ``deletes="keep"`` treats a delete like any other version (its ``before``
    image keeps the lead); ``deletes="apply"`` removes a lead whose newest
    version is a delete (``op = 'd'``).
    """
    newest = newest_versions(lead_versions(raw)).filter(F.col("valid"))
    if deletes == "apply":
        newest = newest.filter(~F.coalesce(F.col("op") == "d", F.lit(False)))
    elif deletes != "keep":
        raise ValueError("deletes must be 'keep' or 'apply'")
    return newest.select(*LEAD_COLUMNS)


def rejected_lead_versions(raw: DataFrame) -> DataFrame:
    """Leads whose newest version fails validation, with each failed rule."""
    newest = newest_versions(lead_versions(raw)).filter(~F.col("valid"))
    checks = lead_checks()
    return newest.select("m_id", "_seq", *[c.alias(n) for n, c in checks.items()])


def lead_history(raw: DataFrame) -> DataFrame:
    """Every version of every lead with the span in which it held.

    Versions follow each other by source time, however late they arrived.  Of versions
    with equal source time only the last arrival counts.  Null bounds are open."""
    versions = latest_per_key(lead_versions(raw).where("m_id is not null"), ["m_id", "source_ts_ms"], [F.desc("_seq")])
    spans = with_next_time(versions.withColumn("valid_from", F.timestamp_millis("source_ts_ms")), ["m_id"], "valid_from", "valid_to")
    return spans.select("_seq", "m_id", "valid_from", "valid_to", "op", *LEAD_COLUMNS[1:], "valid")


def lead_state_at_activity(activities: DataFrame, history: DataFrame) -> DataFrame:
    """Each activity with the status and score its lead had at that time; nulls if
    the lead was unknown then or its version was invalid."""
    versions = history.select(F.col("m_id").alias("lead_id"), "valid_from", F.when(F.col("valid"), F.col("_seq")).alias("lead_version_seq"),
                              F.when(F.col("valid"), F.col("status")).alias("lead_status"), F.when(F.col("valid"), F.col("lead_score")).alias("lead_score"))
    return as_of_join(activities.select("activity_id", "lead_id", "activity_ts"), versions, ["lead_id"], "activity_ts",
                      ["lead_version_seq", "lead_status", "lead_score"], since="valid_from")


def lead_stage_moves(history: DataFrame) -> DataFrame:
    """How often leads move from one status to the next, how many leads do, and the
    median hours between the beginnings of the two.

    Valid versions in a row with the same status are one stage."""
    in_order = Window.partitionBy("m_id").orderBy(F.asc_nulls_first("valid_from"))
    versions = history.where("valid").select("m_id", "valid_from", "status", F.lag("status").over(in_order).alias("before"))
    stages = versions.where("before is null or before <> status").select(
        "m_id", F.col("status").alias("from_status"), F.lead("status").over(in_order).alias("to_status"),
        (F.unix_millis(F.lead("valid_from").over(in_order)) - F.unix_millis("valid_from")).alias("millis"))
    moves, kind = stages.where("to_status is not null"), ["from_status", "to_status"]
    counts = moves.groupBy(*kind, "m_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("nb_moves"), F.count(F.lit(1)).alias("nb_leads"))
    return counts.join(exact_median(moves, kind, "millis", 3_600_000), kind, "left").select(
        *kind, "nb_moves", "nb_leads", (F.col("median") / 3_600_000).alias("median_hours"))


def lead_display_names(leads: DataFrame) -> DataFrame:
    return leads.select("m_id", display_name(F.col("first_name"), F.col("last_name"),
                                             F.col("email")).alias("display_name"))
