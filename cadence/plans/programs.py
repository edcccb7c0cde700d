"""Program cleaning from schemaless JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.changelog import distinct_arrivals, latest_per_key
from cadence.operators.cleaning import PROGRAM_FIELDS, program_rejection, shred_payload

PROGRAM_COLUMNS = ("program_id", "name", "channel", "status", "workspace")


def program_versions(feed: DataFrame) -> DataFrame:
    """Every arrival shredded into text fields, the integer id (``program_key``)
    and the first failed rule (``reason``, null for a usable version)."""
    shredded = shred_payload(distinct_arrivals(feed).withColumn(
        "payload_null", F.col("payload").isNull()))
    return shredded.withColumn("reason", program_rejection())


def program_payload_fields(feed: DataFrame) -> DataFrame:
    versions = program_versions(feed.filter(F.col("payload").isNotNull()))
    return versions.select("_seq", "_rowtime", *PROGRAM_FIELDS, "parsed")


def clean_programs(feed: DataFrame) -> DataFrame:
    """Latest valid, non-Draft version of each program.

    Validation comes first (so a program later set to Draft keeps its last valid
    version); then the latest record time wins, ties to the later arrival.
    """
    versions = program_versions(feed).withColumn("__usable", F.col("reason").isNull())
    latest = latest_per_key(versions, ["program_key"], [
        F.col("__usable").desc(), F.col("_rowtime").desc_nulls_last(), F.col("_seq").desc()])
    return latest.filter(F.col("__usable")).select(F.col("program_key").alias("program_id"), "name", "channel", "status",
                         "workspace")


def rejected_program_payloads(feed: DataFrame) -> DataFrame:
    """Arrivals the program cleaning cannot use, with the first failed rule."""
    return program_versions(feed).filter(F.col("reason").isNotNull()).select("_seq", "reason")
