"""Jobs on the keyed activity topic: publish, ingest, compact, default and union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.changelog import compact_changelog, distinct_arrivals
from cadence.operators.entities import fill_defaults
from cadence.sources.records import (INGEST_COLUMNS, decode_activity_records,
                                     rejected_for_publishing, to_keyed_records)
from cadence.sources.store import append_rows, read_table, write_table

COMPACT_COLUMNS = ("_seq", "key_activity_id", "activity_id", "lead_id", "activity_type",
                   "primary_attribute_value", "timestamp", "metadata", "_rowtime")
UNION_COLUMNS = ("source", "activity_id", "lead_id", "activity_type", "primary_attribute_value",
                 "timestamp", "metadata", "_seq")


def ingest_activity_records(records: DataFrame) -> DataFrame:
    """Typed changes, one per arrival, with tombstone and error markers."""
    return decode_activity_records(records).select(*INGEST_COLUMNS)


def ingest_to_tables(records: DataFrame, location: str) -> DataFrame:
    """Decode ``records`` once and store them under the new folder ``location``.

    ``changes`` holds every typed change; ``quarantine`` holds the records that do not
    decode, with their raw key and value.  Returns the changes."""
    failed = F.col("_error").isNotNull()
    raw = [F.when(failed, F.col(c)).alias(c) for c in ("record_key", "record_value")]
    write_table(decode_activity_records(records).select(*INGEST_COLUMNS, *raw), f"{location}/changes")
    changes = read_table(records.sparkSession, f"{location}/changes")
    write_table(changes.filter(failed).select("_seq", "record_key", "record_value", "_error", "_rowtime"),
                f"{location}/quarantine")
    return changes.select(*INGEST_COLUMNS)


def compact_activity_records(ingested: DataFrame) -> DataFrame:
    """Current topic state: last record per key wins, tombstones delete, keyless
    values all stay; undecodable records are ignored."""
    return compact_changelog(ingested, ["key_activity_id"],
                             ignored=F.col("_error").isNotNull()).select(*COMPACT_COLUMNS)


def fill_activity_defaults(compacted: DataFrame, now: str) -> DataFrame:
    """Entity defaults on decoded records: missing time is ``now``, missing
    metadata an empty map; nothing else changes."""
    return fill_defaults(compacted, now).select(
        "_seq", "activity_id", "lead_id", "activity_type", "primary_attribute_value",
        "timestamp", "metadata")


def publish_activity_records(log: DataFrame) -> DataFrame:
    """Activity rows (once per arrival) as keyed JSON records."""
    return to_keyed_records(distinct_arrivals(log))


def publish_to_folder(log: DataFrame, location: str) -> DataFrame:
    """Append the log's records to ``location``/records and how many rows cannot be
    published to ``location``/rejected.  Returns all records in the folder."""
    append_rows(publish_activity_records(log), f"{location}/records")
    rejected = rejected_for_publishing(log.select("_seq", "activity_type", "primary_attribute_value"))
    append_rows(rejected.agg(F.count_distinct("_seq").alias("rejected")), f"{location}/rejected")
    return read_table(log.sparkSession, f"{location}/records")


def union_activity_feeds(log: DataFrame, records: DataFrame) -> DataFrame:
    """Every typed log row plus every decoded, non-tombstone record row, with
    redeliveries kept on both sides."""
    from_log = log.select(F.lit("log").alias("source"), *UNION_COLUMNS[1:])
    decoded = decode_activity_records(records, dedupe=False)
    from_records = decoded.filter(F.col("_error").isNull() & ~F.col("_deleted")).select(
        F.lit("records").alias("source"), *UNION_COLUMNS[1:])
    return from_log.unionByName(from_records)
