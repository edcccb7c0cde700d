"""Keyed records (a JSON key and a JSON value per message) to and from typed rows.

Publishing turns activity rows into records whose key holds the id and whose
value holds the six activity fields; ingesting decodes records back into typed
changes, marking tombstones (null value) and recording undecodable values in an
``_error`` column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.json import (int_of, is_absent, kind_of, parse_json, probed,
                                    scalar_of, with_probes)
from cadence.operators.changelog import distinct_arrivals

# Valid range of epoch milliseconds for a Spark timestamp (years 1 to 9999).
_MIN_MILLIS, _MAX_MILLIS = -62135596800000, 253402300799999
_INT_FIELDS = ("activity_id", "lead_id", "timestamp")
_TEXT_FIELDS = ("activity_type", "primary_attribute_value")
ACTIVITY_VALUE_FIELDS = ("activity_id", "lead_id", "activity_type", "primary_attribute_value",
                         "timestamp", "metadata")


def to_keyed_records(df: DataFrame) -> DataFrame:
    """Activity rows to ``(_seq, record_key, record_value)`` JSON records.

    The key is ``{"activity_id": n}``; the value holds all six fields with time as
    epoch milliseconds and metadata as an object of strings (a null map is
    written as ``{}``).  Rows without a type or asset cannot be published and are
    left out; see :func:`rejected_for_publishing`.
    """
    ok = df.filter(publishable())
    empty = F.create_map().cast("map<string,string>")
    value = F.struct(
        "activity_id", "lead_id", "activity_type", "primary_attribute_value",
        F.unix_millis("timestamp").alias("timestamp"),
        F.coalesce(F.col("metadata"), empty).alias("metadata"))
    return ok.select("_seq", F.to_json(F.struct("activity_id")).alias("record_key"),
                     F.to_json(value).alias("record_value"))


def publishable() -> Column:
    """The value schema requires a type and an asset string."""
    return F.col("activity_type").isNotNull() & F.col("primary_attribute_value").isNotNull()


def rejected_for_publishing(df: DataFrame) -> DataFrame:
    return df.filter(~publishable())


def decode_activity_records(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Keyed activity records to typed changes.

    ``key_activity_id`` is the integer id in the key; ``_deleted`` marks a
    tombstone (null value); ``_error`` explains a value that does not decode (not
    a JSON object, or a present field of the wrong JSON type), in which case all
    value columns are null.  With ``dedupe`` each arrival (``_seq``) counts once.
    """
    if dedupe:
        df = distinct_arrivals(df)
    parsed = df.select("*", parse_json("record_key").alias("__k"),
                       parse_json("record_value").alias("__v"))
    v = F.col("__v")
    probes = {f"__p_{f}": (v, f"$.{f}") for f in ACTIVITY_VALUE_FIELDS}
    probes["__p_root"] = (v, "$")
    probes["__p_key"] = (F.col("__k"), "$.activity_id")
    frame = with_probes(parsed, probes).withColumn(
        "__meta", F.try_variant_get(v, "$.metadata", "map<string,variant>"))

    def p(f: str) -> Column:
        return probed(f"__p_{f}")

    ints = {f: int_of(p(f), accept_text=False) for f in _INT_FIELDS}
    problems = [F.when(F.col("record_value").isNotNull() & v.isNull(),
                       F.lit("value is not valid JSON")),
                F.when(v.isNotNull() & (kind_of(p("root")) != "object"),
                       F.lit("value is not a JSON object"))]
    for f in _INT_FIELDS:
        problems.append(F.when(~is_absent(p(f)) & ints[f].isNull(), F.lit(f"{f} is not an integer")))
    for f in _TEXT_FIELDS:
        problems.append(F.when(~is_absent(p(f)) & (kind_of(p(f)) != "string"),
                               F.lit(f"{f} is not a string")))
    meta_ok = (kind_of(p("metadata")) == "object") & F.forall(
        F.map_values("__meta"), lambda x: F.substring(F.to_json(x), 1, 1) == '"')
    problems.append(F.when(~is_absent(p("metadata")) & ~meta_ok,
                           F.lit("metadata is not an object of strings")))
    in_range = ints["timestamp"].between(_MIN_MILLIS, _MAX_MILLIS)
    problems.append(F.when(ints["timestamp"].isNotNull() & ~in_range,
                           F.lit("timestamp is out of range")))
    error = F.concat_ws("; ", *problems)
    typed = frame.select(
        "_seq", int_of(probed("__p_key"), accept_text=False).alias("key_activity_id"),
        *[ints[f].alias(f) for f in ("activity_id", "lead_id")],
        *[scalar_of(p(f)).alias(f) for f in _TEXT_FIELDS],
        F.timestamp_millis(F.when(in_range, ints["timestamp"])).alias("timestamp"),
        F.when(meta_ok, F.transform_values(
            "__meta", lambda _, x: F.try_variant_get(x, "$", "string"))).alias("metadata"),
        F.col("record_value").isNull().alias("_deleted"),
        F.when(error != "", error).alias("_error"),
        "_rowtime", "record_key", "record_value")
    failed = F.col("_error").isNotNull()
    value_cols = ["activity_id", "lead_id", *_TEXT_FIELDS, "timestamp", "metadata"]
    return typed.select(
        "_seq", "key_activity_id",
        *[F.when(~failed, F.col(c)).alias(c) for c in value_cols],
        "_deleted", "_error", "_rowtime", "record_key", "record_value")


INGEST_COLUMNS = ("_seq", "key_activity_id", "activity_id", "lead_id", "activity_type",
                  "primary_attribute_value", "timestamp", "metadata", "_deleted", "_error",
                  "_rowtime")
