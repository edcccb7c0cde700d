"""Continuous jobs.  Each ``start_*`` function starts a checkpointed streaming
query and returns it; sinks are idempotent per micro-batch (a replayed batch id
rewrites its own output), so a restart from the checkpoint neither loses nor
doubles records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.operators.changelog import distinct_arrivals, running_max_before
from cadence.operators.cleaning import program_ref, valid_activity
from cadence.plans import dashboard, stored
from cadence.plans.activity_records import COMPACT_COLUMNS
from cadence.plans.incremental import ActivityModel
from cadence.plans.programs import PROGRAM_COLUMNS, program_versions
from cadence.sources.records import decode_activity_records
from cadence.sources.store import BatchStore, write_table
from cadence.streaming.windows import daily_peaks

DELAY = "5 seconds"
WINDOW = "4 hours"


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger, then release it
    (and its checkpoint) so that it can be restarted later."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_load_activity_log(stream: DataFrame, log_location: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append every arriving record to the stored log (Parquet file sink: its
    commit log makes each micro-batch land exactly once)."""
    writer = (stream.writeStream.format("parquet").option("path", log_location)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_clean_activities(stream: DataFrame, store: BatchStore, checkpoint: str,
                           **trigger) -> StreamingQuery:
    """Upsert each micro-batch's valid activities into the keyed clean table."""
    return _start(stream, lambda df, bid: stored.upsert_activity_batch(store, df, bid),
                  checkpoint, **trigger)


def start_latest_leads(stream: DataFrame, store: BatchStore, checkpoint: str,
                       **trigger) -> StreamingQuery:
    """Merge lead changes; an older change never replaces a newer one."""
    return _start(stream, lambda df, bid: stored.merge_lead_batch(store, df, bid),
                  checkpoint, **trigger)


def program_store(spark: SparkSession, location: str) -> BatchStore:
    return BatchStore(spark, location, ["program_id"], ["_rowtime", "_seq"])


def start_latest_programs(stream: DataFrame, store: BatchStore, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Keep the newest valid non-Draft version per program by record time."""
    def handle(df: DataFrame, bid: int) -> None:
        valid = program_versions(df).filter(F.col("reason").isNull()).select(
            F.col("program_key").alias("program_id"), "name", "channel", "status",
            "workspace", "_rowtime", "_seq")
        store.write_batch(bid, valid)
    return _start(stream, handle, checkpoint, **trigger)


def latest_program_table(store: BatchStore) -> DataFrame | None:
    return store.current(PROGRAM_COLUMNS)


# -- keyed activity records ------------------------------------------------------------

def record_store(spark: SparkSession, location: str) -> BatchStore:
    """Current topic state keyed by the record key (keyless records keyed by arrival)."""
    return BatchStore(spark, location, ["store_key"], ["_seq"])


def start_ingest_activity_records(stream: DataFrame, location: str, checkpoint: str,
                                  **trigger) -> StreamingQuery:
    """Decode records; quarantine undecodable ones with their raw key and value;
    keep the typed changes; upsert the compacted current table."""
    spark = stream.sparkSession
    current = record_store(spark, f"{location}/current")

    def handle(df: DataFrame, bid: int) -> None:
        decoded = decode_activity_records(df).persist()
        try:
            write_table(decoded.filter(F.col("_error").isNotNull()).select(
                "_seq", "record_key", "record_value", "_error", "_rowtime"),
                f"{location}/quarantine/batch_id={bid}")
            ok = decoded.filter(F.col("_error").isNull())
            write_table(ok.drop("record_key", "record_value"),
                        f"{location}/changes/batch_id={bid}")
            keyed = ok.withColumn("store_key", F.when(
                F.col("key_activity_id").isNotNull(),
                F.concat(F.lit("k:"), F.col("key_activity_id").cast("string"))).otherwise(
                F.concat(F.lit("s:"), F.col("_seq").cast("string"))))
            current.write_batch(bid, keyed.select("store_key", *COMPACT_COLUMNS, "_deleted"))
        finally:
            decoded.unpersist()
    return _start(stream, handle, checkpoint, **trigger)


def ingested_current_table(spark: SparkSession, location: str) -> DataFrame | None:
    return record_store(spark, f"{location}/current").current(COMPACT_COLUMNS)


# -- event-time window counts ----------------------------------------------------------

def start_program_window_counts(stream: DataFrame, location: str, checkpoint: str,
                                size: str = WINDOW, delay: str = DELAY,
                                **trigger) -> StreamingQuery:
    """Distinct activities per program and window, each window emitted once when
    the watermark passes its end.

    The watermark at a row's arrival is the largest event time among earlier
    arrivals minus ``delay``; rows whose window had already closed are late and
    never counted.  Per micro-batch: the running maximum is carried from earlier
    batches and continued through the batch by a prefix scan; on-time rows are
    kept (one per window, program and activity) until their window closes; then
    windows closed by the new watermark are counted and appended to the output.
    """
    spark = stream.sparkSession
    root = location.rstrip("/")
    interval = F.expr(f"INTERVAL {delay}")

    def progress_before(bid: int) -> list:
        """One small row per earlier batch: its running maximum event time and
        the latest window end it still held open."""
        try:
            prog = spark.read.parquet(f"{root}/progress")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise
        return prog.filter(F.col("batch_id") < bid).collect()

    def handle(df: DataFrame, bid: int) -> None:
        earlier = progress_before(bid)
        before = max([r["max_ts"] for r in earlier if r["max_ts"] is not None], default=None)
        rows = distinct_arrivals(df)
        scanned = running_max_before(rows, "_seq", "timestamp", "__max")
        prior = F.lit(before).cast("timestamp") if before is not None else F.lit(None).cast(
            "timestamp")
        wm = F.greatest(prior, F.col("__max")) - interval
        w = F.window("timestamp", size)
        counted = scanned.filter(valid_activity()).select(
            w["start"].alias("window_start"), w["end"].alias("window_end"),
            program_ref().alias("program_id"), "activity_id", wm.alias("watermark"))
        on_time = counted.filter(F.col("program_id").isNotNull() & (
            F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))))
        write_table(on_time.select("window_start", "window_end", "program_id", "activity_id")
                    .distinct(), f"{root}/open/batch_id={bid}")
        stats = rows.agg(F.max("timestamp").alias("m")).first()
        open_end = spark.read.parquet(f"{root}/open/batch_id={bid}").agg(
            F.max("window_end")).first()[0]
        new_max = max([t for t in (before, stats["m"]) if t is not None], default=None)
        spark.createDataFrame([(bid, new_max, open_end)],
                              "batch_id long, max_ts timestamp, open_end timestamp").write.mode(
            "overwrite").parquet(f"{root}/progress/batch_id={bid}")
        if new_max is None:                       # no row so far has a time; nothing can close
            write_table(on_time.groupBy("window_start", "window_end", "program_id").agg(
                F.count_distinct("activity_id").alias("nb_activities")), f"{root}/emitted/batch_id={bid}")
            return
        low = F.lit(before).cast("timestamp") - interval if before is not None else None
        high = F.lit(new_max).cast("timestamp") - interval
        # Only folders that may still hold a window left open before this batch.
        low_value = spark.range(1).select(low).first()[0] if low is not None else None
        folders = [r["batch_id"] for r in earlier if r["open_end"] is not None
                   and (low_value is None or r["open_end"] > low_value)] + [bid]
        pending = spark.read.option("basePath", f"{root}/open").parquet(
            *[f"{root}/open/batch_id={k}" for k in folders])
        closes = F.col("window_end") <= high
        if low is not None:
            closes = closes & (F.col("window_end") > low)
        emitted = pending.filter(closes).groupBy("window_start", "window_end", "program_id").agg(
            F.count_distinct("activity_id").alias("nb_activities"))
        write_table(emitted, f"{root}/emitted/batch_id={bid}")

    return _start(stream, handle, checkpoint, **trigger)


def emitted_window_counts(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/emitted").select(
        "window_start", "window_end", "program_id", "nb_activities")


def start_daily_program_peaks(stream: DataFrame, location: str, checkpoint: str, size: str = WINDOW,
                              delay: str = DELAY) -> StreamingQuery:
    """Append each program's busiest window of a day to the table at ``location``, once
    the watermark has passed the day.  Open windows are Spark's own state, so a restart
    goes on where the checkpoint ends."""
    peaks = daily_peaks(stream.withColumn("program_id", program_ref()), "timestamp", size, ["program_id"], "activity_id",
                        valid_activity() & F.col("program_id").isNotNull(), delay)
    return (peaks.writeStream.format("parquet").option("path", location).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def start_lookup_leads(stream: DataFrame, leads: BatchStore, location: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append arriving activities with their lead as the stored table has it then.

    The lead table is read anew for every micro-batch, so changes merged into it between
    batches are seen from then on and rows written earlier stay as they are."""
    def handle(df: DataFrame, bid: int) -> None:
        arrived = distinct_arrivals(df).where(valid_activity()).select(
            "_seq", "_rowtime", "activity_id", "lead_id", F.col("timestamp").alias("activity_ts"))
        known = stored.clean_lead_table(leads).select(
            F.col("m_id").alias("lead_id"), F.col("email").alias("lead_email"), F.col("status").alias("lead_status"), "lead_score")
        arrived.join(known, "lead_id", "left").write.mode("overwrite").parquet(f"{location}/batch_id={bid}")
    return _start(stream, handle, checkpoint, **trigger)


# -- enrichment over three updating inputs ---------------------------------------------

def tagged_union(activities: DataFrame, leads: DataFrame, programs: DataFrame) -> DataFrame:
    """One stream of the three feeds, tagged by ``_feed``, so each micro-batch
    sees a consistent slice of all three."""
    return (activities.withColumn("_feed", F.lit("activity"))
            .unionByName(leads.withColumn("_feed", F.lit("lead")), allowMissingColumns=True)
            .unionByName(programs.withColumn("_feed", F.lit("program")),
                         allowMissingColumns=True))


def start_enriched_activities(stream: DataFrame, model: ActivityModel, checkpoint: str,
                              **trigger) -> StreamingQuery:
    """Maintain clean tables, dimension and fact from the tagged feed union:
    every change of an activity, lead or program revises or retracts the
    dependent dimension rows and fact windows, with no time bound."""
    from cadence.tables import ACTIVITY_LOG, LEAD_CHANGES, PROGRAM_FEED

    def handle(df: DataFrame, bid: int) -> None:
        batch = df.persist()
        try:
            part = {tag: batch.filter(F.col("_feed") == tag).select(*schema.fieldNames())
                    for tag, schema in (("activity", ACTIVITY_LOG), ("lead", LEAD_CHANGES),
                                        ("program", PROGRAM_FEED))}
            model.apply_batch(bid, part["activity"], part["lead"], part["program"])
        finally:
            batch.unpersist()
    return _start(stream, handle, checkpoint, **trigger)


# -- dashboard -------------------------------------------------------------------------

def start_dashboard_metrics(stream: DataFrame, location: str, checkpoint: str,
                            **trigger) -> StreamingQuery:
    """Keep the fact change records (once per arrival) and, per micro-batch,
    rewrite the current rows, summary, monthly series and counters under that
    batch's folder."""
    spark = stream.sparkSession
    root = location.rstrip("/")
    records = BatchStore(spark, f"{root}/records", ["_seq"], ["_seq"])

    def handle(df: DataFrame, bid: int) -> None:
        records.write_batch(bid, df)
        all_records = records.current(["record_key", "record_value", "_seq", "_rowtime"],
                                      upto=bid)
        snapshot = dashboard.fact_record_snapshot(all_records)
        part = f"batch_id={bid}"
        write_table(snapshot, f"{root}/current_rows/{part}")
        rows = spark.read.parquet(f"{root}/current_rows/{part}")
        write_table(dashboard.record_dashboard_metrics(rows), f"{root}/summary/{part}")
        write_table(dashboard.record_monthly_series(rows), f"{root}/series/{part}")
        write_table(dashboard.ingest_stats(all_records), f"{root}/counters/{part}")
    return _start(stream, handle, checkpoint, **trigger)


def latest_dashboard_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Summary and counters (without the last error) of the latest micro-batch."""
    root = location.rstrip("/")
    summary = spark.read.parquet(f"{root}/summary")
    counters = spark.read.parquet(f"{root}/counters").drop("last_error")
    last = summary.agg(F.max("batch_id").alias("batch_id"))
    return summary.join(last, "batch_id").join(counters, "batch_id").drop("batch_id")
