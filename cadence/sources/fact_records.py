"""Decoding the per-window program count change records that a dashboard consumes.

Each record has a JSON key and a JSON value; a null value is a tombstone, and a
value that is not a JSON object is a decoding error that the consumer skips and
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.json import kind_of, parse_json, probed, scalar_of, with_probes
from cadence.functions.numbers import parse_int_text
from cadence.functions.time import epoch_to_timestamp, iso_to_timestamp, utc_month
from cadence.operators.changelog import distinct_arrivals

_INTEGRAL_NUMBER = r"^-?[0-9]+$"


def window_start_instant(p: Column) -> Column:
    """Instant of a probed ``window_start``: a number above 1e12 is epoch
    milliseconds, any other number epoch seconds; text is ISO-8601; else null."""
    kind = kind_of(p)
    number = p["raw"].try_cast("double")
    seconds = F.when(number > F.lit(1e12), number / F.lit(1000.0)).otherwise(number)
    return (F.when(kind == "number", epoch_to_timestamp(seconds))
            .when(kind == "string", iso_to_timestamp(p["text"])))


def count_value(p: Column) -> Column:
    """A probed count as an integer: a number (fractions truncated toward zero)
    or integer text; anything else, or a missing field, is 0."""
    kind = kind_of(p)
    raw = p["raw"]
    number = F.when(raw.rlike(_INTEGRAL_NUMBER), raw.try_cast("bigint")).otherwise(
        raw.try_cast("double").try_cast("bigint"))
    value = F.when(kind == "number", number).when(kind == "string", parse_int_text(p["text"]))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def _label_text(raw: Column, text: Column) -> Column:
    """Text of a JSON value in an identity label: a string as is, JSON null or a
    missing value as 'None', anything else as its JSON text."""
    return (F.when(raw.isNull() | (raw == "null"), F.lit("None"))
            .when(F.substring(raw, 1, 1) == '"', text)
            .otherwise(raw))


def decode_fact_records(df: DataFrame) -> DataFrame:
    """One row per arrival with the decoded fields the consumer uses."""
    df = distinct_arrivals(df)
    parsed = df.select("*", parse_json("record_key").alias("__k"),
                       parse_json("record_value").alias("__v"))
    v = F.col("__v")
    frame = with_probes(parsed, {
        "__p_root": (v, "$"), "__p_ws": (v, "$.window_start"),
        "__p_name": (v, "$.program_name"), "__p_n": (v, "$.nb_activities"),
        "__p_key": (F.col("__k"), "$")}).withColumn(
        "__key_map", F.try_variant_get(F.col("__k"), "$", "map<string,variant>"))
    is_object = F.coalesce(kind_of(probed("__p_root")) == "object", F.lit(False))
    error = F.col("record_value").isNotNull() & ~is_object
    error_text = (F.when(v.isNull(), F.lit("value is not valid JSON"))
                  .otherwise(F.lit("value is not a JSON object")))
    ws = probed("__p_ws")
    name = scalar_of(probed("__p_name"))
    entries = F.array_sort(F.map_entries("__key_map"),
                           lambda a, b: F.when(a["key"] < b["key"], -1)
                           .when(a["key"] > b["key"], 1).otherwise(0))
    key_fields = F.array_join(F.transform(entries, lambda e: F.concat(
        e["key"], F.lit("="),
        _label_text(F.to_json(e["value"]), F.try_variant_get(e["value"], "$", "string")))), "|")
    key_is_object = kind_of(probed("__p_key")) == "object"
    source = (F.when(is_object & name.isNotNull(), F.lit("value"))
              .when(key_is_object, F.lit("key_fields"))
              .when(F.col("record_key").isNotNull(), F.lit("key_text"))
              .otherwise(F.lit("anonymous")))
    identity = (F.when(source == "value",
                       F.concat(_label_text(ws["raw"], ws["text"]), F.lit("|"), name))
                .when(source == "key_fields", F.when(F.size("__key_map") > 0, key_fields))
                .when(source == "key_text", F.col("record_key"))
                .otherwise(F.concat(F.lit("__anon_"), F.col("_seq").cast("string"))))
    return frame.select(
        "_seq", "_rowtime", "record_key", "record_value",
        error.alias("is_error"), F.when(error, error_text).alias("error_text"),
        F.col("record_value").isNull().alias("_deleted"),
        F.when(is_object, utc_month(window_start_instant(ws))).alias("month"),
        F.when(is_object, name).alias("program_name"),
        F.when(is_object, count_value(probed("__p_n"))).alias("nb_activities"),
        identity.alias("identity"), source.alias("identity_source"))
