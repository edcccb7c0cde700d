"""The activity dimension and the checks that explain its gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.cleaning import program_ref
from cadence.operators.enrichment import join_leads, join_programs, lookup_join

DIMENSION_COLUMNS = ("activity_id", "lead_id", "activity_type", "primary_attribute_value",
                     "activity_ts", "lead_email", "lead_first_name", "lead_last_name",
                     "lead_score", "lead_status", "program_id", "program_name",
                     "program_channel", "program_status")


def with_program_ref(activities: DataFrame) -> DataFrame:
    """Add the integer ``program_id`` named in ``metadata['program_id']``."""
    return activities.withColumn("program_id", program_ref())


def activity_programs(activities: DataFrame, programs: DataFrame) -> DataFrame:
    """Clean activities joined to their usable (non-Draft) program.

    This is the dimension without its lead columns.  The lead join is a left
    join on the leads' unique key, so it neither adds nor drops rows; counts
    over the dimension (the fact and its variants) are computed from this
    narrower join and never pay for lead cleaning.
    """
    refs = with_program_ref(activities).filter(F.col("program_id").isNotNull())
    return join_programs(refs, programs)


def enrich_activities(activities: DataFrame, leads: DataFrame, programs: DataFrame) -> DataFrame:
    """Each clean activity with its lead and program.

    The program join comes first: it is an inner join against a small table
    (broadcast behind a size check) that drops activities without a usable
    program before the lead join shuffles anything.  The lead join is a left
    join, so activities without a clean lead keep null lead columns.
    """
    return join_leads(activity_programs(activities, programs), leads).select(*DIMENSION_COLUMNS)


def activity_program_refs(activities: DataFrame, programs: DataFrame) -> DataFrame:
    """Why an activity is or is not in the dimension: its program text, the
    parsed id and a status of 'missing', 'not_integer', 'no_program' or 'ok'."""
    ids = programs.select(F.col("program_id").alias("__pid")).withColumn("__known", F.lit(True))
    refs = activities.select("activity_id", F.col("metadata")["program_id"].alias("program_text"),
                             program_ref().alias("program_id"))
    joined = refs.join(ids, refs["program_id"] == ids["__pid"], "left")
    status = (F.when(F.col("program_text").isNull(), F.lit("missing"))
              .when(F.col("program_id").isNull(), F.lit("not_integer"))
              .when(F.col("__known").isNull(), F.lit("no_program"))
              .otherwise(F.lit("ok")))
    return joined.select("activity_id", "program_text", "program_id", status.alias("status"))


def activities_without_lead(activities: DataFrame, leads: DataFrame) -> DataFrame:
    """Dimension rows with no clean lead.  ``leads`` holds each known ``m_id`` and
    whether its newest version is ``valid``; ``in_changes`` tells a lead whose newest
    version is invalid from one that no change names."""
    known = leads.select(F.col("m_id").alias("lead_id"), "valid")
    return activities.join(known, "lead_id", "left").filter(~F.coalesce("valid", F.lit(False))).select(
        "activity_id", "lead_id", "program_id", F.col("valid").isNotNull().alias("in_changes"))


def lookup_lead_profile(activities: DataFrame, leads: DataFrame) -> DataFrame:
    """Each activity with the list of its matching lead rows (empty if none)."""
    out = lookup_join(activities.select("activity_id", "lead_id"), leads, "lead_id", "m_id",
                      ["email", "first_name", "last_name", "lead_score", "status"], "leads", unique=True)
    return out.select("activity_id", "lead_id", "leads")
