"""Declared schemas of the raw feeds and the keyed tables built from them.

Nothing is inferred: every feed is read with the schema below, so a file with a
drifting schema fails at the scan instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ACTIVITY_LOG = _schema(
    ("activity_id", T.LongType()), ("lead_id", T.LongType()),
    ("activity_type", T.StringType()), ("primary_attribute_value", T.StringType()),
    ("timestamp", T.TimestampType()), ("metadata", STRING_MAP),
    ("_seq", T.LongType()), ("_rowtime", T.TimestampType()))

LEAD_CHANGES = _schema(
    ("m_id", T.StringType()), ("before", T.StringType()), ("after", T.StringType()),
    ("op", T.StringType()), ("source_ts_ms", T.LongType()), ("_seq", T.LongType()))

PROGRAM_FEED = _schema(
    ("payload", T.StringType()), ("_seq", T.LongType()), ("_rowtime", T.TimestampType()))

KEYED_RECORDS = _schema(
    ("record_key", T.StringType()), ("record_value", T.StringType()),
    ("_seq", T.LongType()), ("_rowtime", T.TimestampType()))

PROGRAM_BOOKINGS = _schema(
    ("program_id", T.LongType()), ("revenue_cents", T.LongType()), ("cost_cents", T.LongType()),
    ("_seq", T.LongType()), ("_rowtime", T.TimestampType()))

RAW_SCHEMAS = {
    "activity_log": ACTIVITY_LOG,
    "lead_changes": LEAD_CHANGES,
    "program_feed": PROGRAM_FEED,
    "activity_messages": KEYED_RECORDS,
    "window_count_records": KEYED_RECORDS,
    "program_bookings": PROGRAM_BOOKINGS,
}

CLEAN_ACTIVITIES = _schema(
    ("activity_id", T.LongType()), ("lead_id", T.LongType()),
    ("activity_type", T.StringType()), ("primary_attribute_value", T.StringType()),
    ("activity_ts", T.TimestampType()), ("metadata", STRING_MAP), ("_seq", T.LongType()))

CLEAN_LEADS = _schema(
    ("m_id", T.LongType()), ("email", T.StringType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("lead_score", T.IntegerType()), ("status", T.StringType()),
    ("attributes", STRING_MAP), ("created_at", T.TimestampType()))

CLEAN_PROGRAMS = _schema(
    ("program_id", T.LongType()), ("name", T.StringType()), ("channel", T.StringType()),
    ("status", T.StringType()), ("workspace", T.StringType()))

# Changes of activity versions, the dimension and the fact, per batch of raw rows.
ACTIVITY_VERSIONS = _schema(
    ("activity_id", T.LongType()), ("sign", T.IntegerType()), ("_seq", T.LongType()),
    ("lead_id", T.LongType()), ("activity_type", T.StringType()),
    ("primary_attribute_value", T.StringType()), ("activity_ts", T.TimestampType()),
    ("program_id", T.LongType()), ("since", T.LongType()), ("batch", T.LongType()))

DIMENSION_CHANGES = _schema(
    ("activity_id", T.LongType()), ("lead_id", T.LongType()), ("activity_type", T.StringType()),
    ("primary_attribute_value", T.StringType()), ("activity_ts", T.TimestampType()),
    ("lead_email", T.StringType()), ("lead_first_name", T.StringType()),
    ("lead_last_name", T.StringType()), ("lead_score", T.IntegerType()),
    ("lead_status", T.StringType()), ("program_id", T.LongType()), ("program_name", T.StringType()),
    ("program_channel", T.StringType()), ("program_status", T.StringType()),
    ("sign", T.IntegerType()), ("batch", T.LongType()))

FACT_CHANGES = _schema(
    ("window_start", T.TimestampType()), ("window_end", T.TimestampType()),
    ("program_id", T.LongType()), ("program_name", T.StringType()),
    ("nb_activities", T.LongType()), ("batch", T.LongType()))


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its key, whether records replace by key, and its event time."""

    name: str
    key: tuple[str, ...]
    mode: str = "upsert"          # "append" keeps every record, "upsert" replaces by key
    event_time: str | None = None
    not_null: tuple[str, ...] = field(default_factory=tuple)
    buckets: int = 0              # 0 = let the writer choose; >0 = bucket by key


TABLE_SPECS = {
    "activity_log": TableSpec("activity_log", ("activity_id",), mode="append"),
    "clean_activities": TableSpec(
        "clean_activities", ("activity_id",), event_time="activity_ts",
        not_null=("activity_id", "lead_id", "activity_type", "primary_attribute_value",
                  "activity_ts", "metadata")),
    "clean_leads": TableSpec(
        "clean_leads", ("m_id",),
        not_null=("m_id", "email", "lead_score", "status", "attributes", "created_at")),
    "clean_programs": TableSpec(
        "clean_programs", ("program_id",),
        not_null=("program_id", "name", "channel", "status", "workspace")),
    "enrich_activities": TableSpec("enrich_activities", ("activity_id",), event_time="activity_ts"),
    "program_activity_fact": TableSpec("program_activity_fact", ("window_start", "program_id")),
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def load_values(spark: SparkSession, schema: T.StructType, rows: list[tuple]) -> DataFrame:
    """An inline typed relation (``INSERT ... VALUES``), e.g. seed rows."""
    return spark.createDataFrame(rows, schema)
