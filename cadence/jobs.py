"""Runnable jobs: each takes a session and the folder holding the raw feeds
(``activity_log``, ``lead_changes``, ``program_feed``, ``activity_messages``,
``window_count_records`` as Parquet) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the pipeline logic
lives in :mod:`cadence.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import (activities, activity_records, attribution, audit, dashboard, dimension, fact,
                           leads, programs)
from cadence.session import configure, run_dir
from cadence.sources.store import define_model, write_table
from cadence.tables import TABLE_SPECS, read_raw

# Paging parameters of the cursor-style snapshot fetch.
PAGE_OFFSET, PAGE_SIZE = 1000, 100
# Time used for activity records that carry none.
DEFAULT_NOW = "2025-07-07 00:00:00"


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_raw(spark, source_dir, name)


# --- clean tables -----------------------------------------------------------------

def _activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return activities.clean_activities(_raw(spark, source_dir, "activity_log"))


def _leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.clean_leads(_raw(spark, source_dir, "lead_changes"))


def _programs(spark: SparkSession, source_dir: str) -> DataFrame:
    return programs.clean_programs(_raw(spark, source_dir, "program_feed"))


def _written(df: DataFrame, name: str, clustered: bool = True) -> DataFrame:
    """Write ``df`` as the keyed table ``name`` to a new folder and read it back."""
    path = run_dir(df.sparkSession, name)
    write_table(df, path, TABLE_SPECS[name].key, clustered=clustered)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(_activities(spark, source_dir), "clean_activities")


def clean_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(_leads(spark, source_dir), "clean_leads")


def clean_leads_apply_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.clean_leads(_raw(spark, source_dir, "lead_changes"), deletes="apply")


def clean_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(_programs(spark, source_dir), "clean_programs")


def enrich_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension, joined to stored leads: both sides of that join then start at a
    shuffle of their own, which lets Spark split the partition of a hot lead."""
    joined = dimension.enrich_activities(_activities(spark, source_dir), clean_leads(spark, source_dir),
                                         _programs(spark, source_dir))
    return _written(joined, "enrich_activities", clustered=False)


def activity_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension's rows without lead columns (see
    :func:`cadence.plans.dimension.activity_programs`)."""
    return dimension.activity_programs(_activities(spark, source_dir),
                                       _programs(spark, source_dir))


def program_activity_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct activities per program per 4-hour window, from the raw feeds."""
    return fact.program_activity_fact(activity_programs(spark, source_dir))


# --- fact variants ----------------------------------------------------------------

def program_activity_fact_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.fact_by_name(program_activity_fact(spark, source_dir))


def daily_program_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.program_activity_fact(activity_programs(spark, source_dir), size="1 day")


def channel_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.channel_window_counts(activity_programs(spark, source_dir))


def window_counts_with_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.window_counts_with_unknown(_activities(spark, source_dir),
                                           _programs(spark, source_dir))


def approx_program_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.approx_program_window_counts(activity_programs(spark, source_dir))


# --- dashboard --------------------------------------------------------------------

def fact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.fact_summary(program_activity_fact(spark, source_dir))


def monthly_program_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.monthly_program_activity(program_activity_fact(spark, source_dir))


def program_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.program_totals(monthly_program_activity(spark, source_dir))


def top_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_programs(program_totals(spark, source_dir))


def monthly_top_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months' rows are stored once, as the series read them several times."""
    monthly = define_model(monthly_program_activity(spark, source_dir), "monthly_program_activity", "table", run_dir(spark, "monthly"))
    return dashboard.monthly_top_series(monthly)


def dashboard_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.dashboard_histogram(monthly_top_series(spark, source_dir))


# --- fact change records (dashboard consumer) -------------------------------------

def fact_record_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.fact_record_snapshot(_raw(spark, source_dir, "window_count_records"))


def fact_record_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.fact_record_months(_raw(spark, source_dir, "window_count_records"))


def fact_record_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.fact_record_identity(_raw(spark, source_dir, "window_count_records"))


def record_dashboard_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.record_dashboard_metrics(fact_record_snapshot(spark, source_dir))


def record_monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.record_monthly_series(fact_record_snapshot(spark, source_dir))


def ingest_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.ingest_stats(_raw(spark, source_dir, "window_count_records"))


# --- entity fields and activity reports -------------------------------------------

def lead_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.lead_display_names(_leads(spark, source_dir))


def high_intent_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return activities.high_intent_activities(_activities(spark, source_dir)).drop(
        "activity_ts")


def lead_high_intent_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return activities.lead_high_intent_counts(
        activities.high_intent_activities(_activities(spark, source_dir)))


def lookup_lead_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension.lookup_lead_profile(_activities(spark, source_dir),
                                         clean_leads(spark, source_dir))


def page_clean_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return activities.page_rows(clean_activities(spark, source_dir), ["activity_id"],
                                PAGE_OFFSET, PAGE_SIZE)


def activity_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return activities.activity_change_feed(_raw(spark, source_dir, "activity_log"))


def late_activity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.late_activity_audit(_raw(spark, source_dir, "activity_log"))


# --- quality checks ---------------------------------------------------------------

def activity_program_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension.activity_program_refs(_activities(spark, source_dir),
                                           _programs(spark, source_dir))


def activities_without_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    newest = leads.newest_versions(leads.lead_versions(_raw(spark, source_dir, "lead_changes")))
    known = define_model(newest.select("m_id", "valid"), "lead_validity", "table", run_dir(spark, "lead-validity"))
    return dimension.activities_without_lead(activity_programs(spark, source_dir), known)


def duplicate_activity_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return activities.duplicate_activity_ids(_raw(spark, source_dir, "activity_log"))


def null_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.operators.quality import check_not_null
    parts = [("clean_activities", _activities), ("clean_leads", _leads),
             ("clean_programs", _programs)]
    out = None
    for name, job in parts:
        report = check_not_null(job(spark, source_dir), TABLE_SPECS[name].not_null, name)
        out = report if out is None else out.unionByName(report)
    return out


def unwrap_lead_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.lead_versions(_raw(spark, source_dir, "lead_changes"))


def rejected_lead_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return leads.rejected_lead_versions(_raw(spark, source_dir, "lead_changes"))


def program_payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return programs.program_payload_fields(_raw(spark, source_dir, "program_feed"))


def rejected_program_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return programs.rejected_program_payloads(_raw(spark, source_dir, "program_feed"))


# --- keyed activity records -------------------------------------------------------

def ingest_activity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store typed changes and a quarantine of undecodable records; return the changes."""
    return activity_records.ingest_to_tables(_raw(spark, source_dir, "activity_messages"),
                                             run_dir(spark, "activity-ingest"))


def compact_activity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_records.compact_activity_records(
        activity_records.ingest_activity_records(_raw(spark, source_dir, "activity_messages")))


def fill_activity_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_records.fill_activity_defaults(compact_activity_records(spark, source_dir),
                                                   DEFAULT_NOW)


def publish_activity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append records to a folder, with the number of rejected rows beside them."""
    return activity_records.publish_to_folder(_raw(spark, source_dir, "activity_log"),
                                              run_dir(spark, "activity-topic"))


def union_activity_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_records.union_activity_feeds(_raw(spark, source_dir, "activity_log"),
                                                 _raw(spark, source_dir, "activity_messages"))


# --- stored tables ----------------------------------------------------------------

def build_activity_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Build the five keyed tables from the raw feeds into ``out_dir`` (a new
    folder under the shared checkpoint folder by default)."""
    from cadence.plans.stored import build_activity_tables as build
    target = out_dir or run_dir(spark, "activity-tables")
    return build(spark, _raw(spark, source_dir, "activity_log"),
                 _raw(spark, source_dir, "lead_changes"),
                 _raw(spark, source_dir, "program_feed"), target)


# --- continuous jobs (run until the available input is consumed) ------------------

def run_to_end(query) -> None:
    from cadence.streaming.jobs import run_to_end as finish
    finish(query)


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def _feed(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    from cadence.streaming.sources import read_feed_stream
    configure(spark)
    return read_feed_stream(spark, source_dir, name, files_per_batch)


def stream_load_activity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.streaming.jobs import start_load_activity_log
    table, checkpoint = _stream_dirs(spark, "activity-log-stream")
    run_to_end(start_load_activity_log(_feed(spark, source_dir, "activity_log"), table,
                            checkpoint))
    return spark.read.parquet(table)


def stream_clean_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.plans.stored import clean_activity_store, clean_activity_table
    from cadence.streaming.jobs import start_clean_activities
    table, checkpoint = _stream_dirs(spark, "clean-activities-stream")
    store = clean_activity_store(spark, table)
    run_to_end(start_clean_activities(_feed(spark, source_dir, "activity_log"), store,
                           checkpoint))
    return clean_activity_table(store)


def stream_latest_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.plans.stored import clean_lead_table, lead_state_store
    from cadence.streaming.jobs import start_latest_leads
    table, checkpoint = _stream_dirs(spark, "lead-stream")
    store = lead_state_store(spark, table)
    run_to_end(start_latest_leads(_feed(spark, source_dir, "lead_changes"), store,
                       checkpoint))
    return clean_lead_table(store)


def stream_latest_programs(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.streaming.jobs import latest_program_table, program_store, start_latest_programs
    table, checkpoint = _stream_dirs(spark, "program-stream")
    store = program_store(spark, table)
    run_to_end(start_latest_programs(_feed(spark, source_dir, "program_feed"), store,
                          checkpoint))
    return latest_program_table(store)


def stream_ingest_activity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.streaming.jobs import ingested_current_table, start_ingest_activity_records
    table, checkpoint = _stream_dirs(spark, "record-ingest-stream")
    run_to_end(start_ingest_activity_records(_feed(spark, source_dir, "activity_messages"), table,
                                  checkpoint))
    return ingested_current_table(spark, table)


def stream_program_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.streaming.jobs import emitted_window_counts, start_program_window_counts
    table, checkpoint = _stream_dirs(spark, "window-count-stream")
    run_to_end(start_program_window_counts(_feed(spark, source_dir, "activity_log"), table,
                                checkpoint))
    return emitted_window_counts(spark, table)


def stream_daily_program_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each program's busiest 4-hour window per day, written when the day is complete."""
    from cadence.streaming.jobs import start_daily_program_peaks
    table, checkpoint = _stream_dirs(spark, "daily-peak-stream")
    run_to_end(start_daily_program_peaks(_feed(spark, source_dir, "activity_log"), table, checkpoint))
    return spark.read.schema("day date, program_id long, peak_activities long").parquet(table)


def _run_activity_model(spark: SparkSession, source_dir: str, job: str, files_per_batch: int | None = None):
    from cadence.plans.incremental import ActivityModel
    from cadence.streaming.jobs import start_enriched_activities, tagged_union
    table, checkpoint = _stream_dirs(spark, job)
    model = ActivityModel(spark, table)
    feed = tagged_union(*[_feed(spark, source_dir, name, files_per_batch)
                          for name in ("activity_log", "lead_changes", "program_feed")])
    run_to_end(start_enriched_activities(feed, model, checkpoint))
    return model


def stream_enriched_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_activity_model(spark, source_dir, "dimension-stream").dimension_table()


def stream_activity_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_activity_model(spark, source_dir, "fact-stream").fact_table()


def stream_window_counts_signed(spark: SparkSession, source_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Every window count the stream wrote, first values and later corrections: each
    micro-batch adds the signs of its dimension changes to the counts held so far.
    The row with the largest ``batch`` is a window's current count, 0 if it vanished."""
    return _run_activity_model(spark, source_dir, "signed-stream", files_per_batch).fact_changes()


def stream_dashboard_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadence.streaming.jobs import latest_dashboard_metrics, start_dashboard_metrics
    table, checkpoint = _stream_dirs(spark, "dashboard-stream")
    run_to_end(start_dashboard_metrics(_feed(spark, source_dir, "window_count_records"), table,
                            checkpoint))
    return latest_dashboard_metrics(spark, table)


# --- engagement reports -----------------------------------------------------------

def lead_engagement_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lead and 4-hour window: clean activities and high-intent activities."""
    return activities.lead_engagement_windows(
        activities.high_intent_activities(_activities(spark, source_dir)))


def program_channel_monthly_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and program channel: activities and share of the month."""
    return fact.channel_monthly_mix(activity_programs(spark, source_dir))


# --- leads over time, attribution and reach ----------------------------------------

def lead_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lead version with the span in which it held, as a stored table."""
    return define_model(leads.lead_history(_raw(spark, source_dir, "lead_changes")), "lead_history", "table",
                        run_dir(spark, "lead-history"))


def lead_state_at_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and score each activity's lead had when the activity happened."""
    return leads.lead_state_at_activity(_activities(spark, source_dir), lead_history(spark, source_dir))


def program_conversion_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each program contributed to leads' high-intent activities."""
    touches = define_model(activity_programs(spark, source_dir).select(
        "lead_id", "program_id", "program_name", "activity_type", "activity_ts"), "program_touches", "table", run_dir(spark, "touches"))
    return attribution.program_conversion_credit(touches)


def program_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct leads and activities per program, region and industry, with subtotals."""
    return attribution.program_audience(activity_programs(spark, source_dir), _leads(spark, source_dir))


def lead_first_touch_program(spark: SparkSession, source_dir: str) -> DataFrame:
    """The program of each lead's earliest activity."""
    return attribution.lead_first_touch_program(_activities(spark, source_dir), _programs(spark, source_dir))


def program_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and return on investment per program."""
    return attribution.program_roi(_raw(spark, source_dir, "program_bookings"), _programs(spark, source_dir))


def program_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day from which each program's revenue covers its cost for good."""
    return attribution.program_payback(_raw(spark, source_dir, "program_bookings"), _programs(spark, source_dir))


def lead_stage_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves of leads from one status to the next, with the median time they take."""
    return leads.lead_stage_moves(lead_history(spark, source_dir))


def lead_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits: each lead's activities, split where the lead was inactive for half an hour."""
    return activities.lead_sessions(_activities(spark, source_dir))
