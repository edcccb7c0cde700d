"""Joins that enrich activities with their lead and program."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAD_COLUMNS = {"email": "lead_email", "first_name": "lead_first_name",
                "last_name": "lead_last_name", "lead_score": "lead_score",
                "status": "lead_status"}
PROGRAM_COLUMNS = {"name": "program_name", "channel": "program_channel",
                   "status": "program_status"}


def join_leads(activities: DataFrame, leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left join on ``lead_id = m_id`` and the columns ``by`` that both sides have:
    adds the five lead columns; activities without a lead stay with nulls.  Leads
    grow with the data, so the strategy is left to adaptive execution, which also
    splits a hot lead's partition."""
    lead_side = leads.select(F.col("m_id").alias("lead_id"), *by,
                             *[F.col(s).alias(t) for s, t in LEAD_COLUMNS.items()])
    return activities.join(lead_side, ["lead_id", *by], "left")


def join_programs(activities: DataFrame, programs: DataFrame, program_id: str = "program_id",
                  exclude_draft: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Inner join on the program id and the columns ``by`` (an activity without a usable program has no
    row), keeping programs whose status is not exactly ``'Draft'``.

    The program side is one row per program.  Spark broadcasts it when its
    size is under the broadcast threshold, checked from file statistics when
    planning and again from the actual shuffle size under adaptive execution;
    a larger program table is joined by shuffling both sides."""
    prog = programs
    if exclude_draft:
        prog = prog.filter(F.col("status") != "Draft")
    prog = prog.select(F.col("program_id").alias(program_id), *by,
                       *[F.col(s).alias(t) for s, t in PROGRAM_COLUMNS.items()])
    return activities.join(prog, [program_id, *by], "inner")


def lookup_join(df: DataFrame, external: DataFrame, left_on: str, right_on: str,
                fields: Sequence[str], out: str, unique: bool = False) -> DataFrame:
    """Enrich each row with the list of matching ``external`` rows (as structs of
    ``fields``); an empty list when none match.  No row of ``df`` is dropped.

    The list gathers every match of a key in one row, so use it where the
    external side has few rows per key; for many matches per key a plain join
    keeps rows apart.  ``unique`` says that ``external`` has one row per key, as a
    keyed table has; it is then joined as it is, without a grouping first."""
    key = F.col(right_on).alias("__k")
    if unique:
        grouped = external.select(key, F.array(F.struct(*fields)).alias(out))
    else:
        grouped = external.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias(out))
    joined = df.join(grouped, df[left_on] == grouped["__k"], "left").drop("__k")
    empty = F.array().cast(grouped.schema[out].dataType)
    return joined.withColumn(out, F.coalesce(F.col(out), empty))
