"""Dashboard numbers: fact summary, monthly series with top-k and Other, and the
consumer view rebuilt from fact change records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.changelog import latest_per_key
from cadence.operators.metrics import (histogram_arrays, monthly_activity, summary,
                                       top_k, top_k_with_other, window_month)
from cadence.operators.metrics import program_totals as _program_totals
from cadence.sources.fact_records import decode_fact_records

TOP_K = 8


def fact_summary(fact: DataFrame) -> DataFrame:
    """Row count, distinct names, total, maximum and the peak single row (ties to
    the latest window, then the greatest name, then the greatest id)."""
    return summary(fact, "nb_activities", "program_name",
                   [F.col("window_start"), F.col("program_name"), F.col("program_id")])


def monthly_program_activity(fact: DataFrame) -> DataFrame:
    """Sum of window counts per UTC month and program name."""
    return monthly_activity(fact, window_month("window_start"), F.col("program_name"))


def program_totals(monthly: DataFrame) -> DataFrame:
    return _program_totals(monthly)


def top_programs(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(totals, k)


def monthly_top_series(monthly: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k_with_other(monthly, k)


def dashboard_histogram(series: DataFrame) -> DataFrame:
    return histogram_arrays(series)


def fact_record_snapshot(records: DataFrame) -> DataFrame:
    """Current dashboard rows from fact change records.

    Records apply in arrival order, once each; values that are not JSON objects
    are skipped.  The key is the record key text (a keyless value is its own row
    under ``anon:<_seq>``); a tombstone removes its key and a later value
    restores it.  ``first_seq`` is the first value after the key's last
    tombstone, the row's position in the consumer's insertion order.
    """
    decoded = decode_fact_records(records)
    row_key = (F.when(F.col("record_key").isNotNull(), F.col("record_key"))
               .when(~F.col("_deleted"), F.concat(F.lit("anon:"), F.col("_seq").cast("string"))))
    keyed = decoded.withColumn("row_key", row_key)
    usable = ~F.col("is_error") & F.col("row_key").isNotNull()
    current = latest_per_key(keyed, ["row_key"], [F.col("is_error").asc(), F.col("_seq").desc()]
                             ).filter(usable & ~F.col("_deleted"))
    last_tomb = keyed.groupBy("row_key").agg(
        F.max(F.when(F.col("_deleted"), F.col("_seq"))).alias("__last_tomb"))
    after_tomb = (~F.col("_deleted") & ~F.col("is_error")
                  & (F.col("__last_tomb").isNull() | (F.col("_seq") > F.col("__last_tomb"))))
    first = (keyed.select("row_key", "_seq", "_deleted", "is_error")
             .join(last_tomb, "row_key")
             .groupBy("row_key").agg(F.min(F.when(after_tomb, F.col("_seq"))).alias("first_seq")))
    return current.join(first, "row_key", "left").select(
        "row_key", "month", "program_name", "nb_activities", "first_seq", "_seq")


def record_dashboard_metrics(snapshot: DataFrame) -> DataFrame:
    """Summary over the current rows; the peak is taken among rows with a
    non-negative count, ties to the row inserted last."""
    return summary(snapshot, "nb_activities", "program_name", [F.col("first_seq")],
                   peak_filter=F.col("nb_activities") >= 0)


def record_monthly_series(snapshot: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k plus Other monthly series over current rows with a readable month."""
    rows = snapshot.filter(F.col("month").isNotNull())
    return top_k_with_other(monthly_activity(rows, F.col("month"), F.col("program_name")), k)


def fact_record_months(records: DataFrame) -> DataFrame:
    decoded = decode_fact_records(records)
    return decoded.filter(F.col("record_value").isNotNull() & ~F.col("is_error")).select(
        "_seq", "month")


def fact_record_identity(records: DataFrame) -> DataFrame:
    return decode_fact_records(records).select(
        "_seq", "identity", F.col("identity_source").alias("source"))


def ingest_stats(records: DataFrame) -> DataFrame:
    """Consumer counters: messages (tombstones included), decoding errors, the
    last error and the record time of the last message."""
    decoded = decode_fact_records(records)
    err = F.col("is_error")
    last_ts = F.max_by("_rowtime", F.when(~err, F.col("_seq")))
    return decoded.agg(
        F.count_if(~err).alias("messages_total"), F.count_if(err).alias("errors_total"),
        F.max_by(F.concat(F.lit("record "), F.col("_seq").cast("string"), F.lit(": "),
                          F.col("error_text")), F.when(err, F.col("_seq"))).alias("last_error"),
        last_ts.alias("__ts"),
    ).select(
        F.col("messages_total").cast("bigint"), F.col("errors_total").cast("bigint"),
        "last_error",
        (F.unix_micros("__ts") / F.lit(1_000_000.0)).alias("last_message_ts"),
        F.date_format("__ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("last_message_ts_iso"))
