"""Streaming jobs give the batch result for a split of the input into several
micro-batches, and survive a restart from their checkpoint."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.plans import audit, stored
from cadence.plans.incremental import ActivityModel
from cadence.streaming import jobs as streaming
from cadence.streaming.sources import read_feed_stream
from cadence.tables import ACTIVITY_LOG, LEAD_CHANGES, read_raw


def as_text(df):
    return df.select(*[F.to_json(F.array_sort(F.map_entries(c))).alias(c)
                       if str(df.schema[c].dataType).startswith("Map") else F.col(c)
                       for c in df.columns])


def same_rows(a, b):
    a, b = as_text(a), as_text(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(spark, source, name, folder, parts=4):
    """Write feed ``name`` into ``folder`` as ``parts`` files in arrival order."""
    raw = read_raw(spark, source, name)
    lo, hi = raw.agg(F.min("_seq"), F.max("_seq")).first()
    width = max(1, (hi - lo + parts) // parts)
    for k in range(parts):
        part = raw.filter((F.col("_seq") - lo >= k * width) & (F.col("_seq") - lo < (k + 1) * width))
        part.coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder, name):
    return read_feed_stream(spark, folder, name, max_files_per_trigger=1, file_glob=None)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_clean_activities_stream_with_restart(spark, sf_small, work):
    landing = os.path.join(work, "landing")
    land(spark, sf_small, "activity_log", landing, parts=3)
    store = stored.clean_activity_store(spark, os.path.join(work, "table"))
    checkpoint = os.path.join(work, "checkpoint")
    streaming.run_to_end(streaming.start_clean_activities(
        stream(spark, landing, "activity_log"), store, checkpoint))
    streaming.run_to_end(streaming.start_clean_activities(
        stream(spark, landing, "activity_log"), store, checkpoint))     # restart: nothing new
    assert store.committed_ids() == [0, 1, 2]
    assert same_rows(stored.clean_activity_table(store), jobs.clean_activities(spark, sf_small))


def test_leads_programs_and_records_streams(spark, sf_small, work):
    for name in ("lead_changes", "program_feed", "activity_messages"):
        land(spark, sf_small, name, os.path.join(work, name))
    leads = stored.lead_state_store(spark, os.path.join(work, "leads"))
    streaming.run_to_end(streaming.start_latest_leads(
        stream(spark, os.path.join(work, "lead_changes"), "lead_changes"), leads,
        os.path.join(work, "ck1")))
    assert same_rows(stored.clean_lead_table(leads), jobs.clean_leads(spark, sf_small))
    progs = streaming.program_store(spark, os.path.join(work, "programs"))
    streaming.run_to_end(streaming.start_latest_programs(
        stream(spark, os.path.join(work, "program_feed"), "program_feed"), progs,
        os.path.join(work, "ck2")))
    assert same_rows(streaming.latest_program_table(progs), jobs.clean_programs(spark, sf_small))
    loc = os.path.join(work, "records")
    streaming.run_to_end(streaming.start_ingest_activity_records(
        stream(spark, os.path.join(work, "activity_messages"), "activity_messages"), loc,
        os.path.join(work, "ck3")))
    assert same_rows(streaming.ingested_current_table(spark, loc),
                     jobs.compact_activity_records(spark, sf_small))


def test_window_count_stream_matches_closed_windows(spark, sf_small, work):
    landing = os.path.join(work, "landing")
    land(spark, sf_small, "activity_log", landing, parts=5)
    loc = os.path.join(work, "counts")
    streaming.run_to_end(streaming.start_program_window_counts(
        stream(spark, landing, "activity_log"), loc, os.path.join(work, "ck")))
    got = streaming.emitted_window_counts(spark, loc)
    assert got.groupBy("window_start", "program_id").count().filter("count > 1").count() == 0
    expected = audit.closed_window_counts(read_raw(spark, sf_small, "activity_log"))
    assert same_rows(got, expected)


def test_enriched_stream_any_interleaving(spark, sf_small, work):
    for name in ("activity_log", "lead_changes", "program_feed"):
        land(spark, sf_small, name, os.path.join(work, name), parts=3)
    model = ActivityModel(spark, os.path.join(work, "model"))
    feed = streaming.tagged_union(stream(spark, os.path.join(work, "activity_log"), "activity_log"),
                                  stream(spark, os.path.join(work, "lead_changes"), "lead_changes"),
                                  stream(spark, os.path.join(work, "program_feed"), "program_feed"))
    streaming.run_to_end(streaming.start_enriched_activities(feed, model, os.path.join(work, "ck")))
    assert same_rows(model.dimension_table(), jobs.enrich_activities(spark, sf_small))
    assert same_rows(model.fact_table(), jobs.program_activity_fact(spark, sf_small))
    corrections = model.fact_changes()
    assert corrections.groupBy("window_start", "program_id").count().where("count > 1").count() > 0


def test_dashboard_stream(spark, sf_small, work):
    landing = os.path.join(work, "landing")
    land(spark, sf_small, "window_count_records", landing, parts=3)
    loc = os.path.join(work, "dash")
    streaming.run_to_end(streaming.start_dashboard_metrics(
        stream(spark, landing, "window_count_records"), loc, os.path.join(work, "ck")))
    got = streaming.latest_dashboard_metrics(spark, loc)
    expected = jobs.record_dashboard_metrics(spark, sf_small).crossJoin(
        jobs.ingest_stats(spark, sf_small).drop("last_error"))
    assert same_rows(got, expected)


def test_feed_as_file_and_as_folder(spark, sf_small, tmp_path):
    """A feed stored as a folder of part files streams like a single file."""
    from cadence import jobs
    raw = spark.read.parquet(f"{sf_small}/activity_log.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "activity_log.parquet"))
    want = jobs.clean_activities(spark, sf_small).count()
    assert jobs.stream_clean_activities(spark, str(tmp_path)).count() == want
    assert jobs.stream_clean_activities(spark, sf_small).count() == want


def test_daily_peaks_are_written_once_when_the_day_is_over(spark, work):
    """Made-up activities over three days; the third day stays open."""
    def rows(seqs):
        return [(i, 1, "Open Email", "a", dt.datetime(2025, 3, day, hour), {"program_id": "7"}, i, None) for i, (day, hour) in seqs]
    arrivals = list(enumerate([(1, 1), (1, 2), (1, 9), (2, 5), (2, 6), (2, 6), (3, 1)]))
    landing, table, checkpoint = (os.path.join(work, n) for n in ("landing", "table", "checkpoint"))
    seen = []
    for part in (arrivals[:4], arrivals[3:5], arrivals[5:]):                 # the fourth arrives twice
        spark.createDataFrame(rows(part), ACTIVITY_LOG).coalesce(1).write.mode("append").parquet(landing)
        streaming.run_to_end(streaming.start_daily_program_peaks(stream(spark, landing, "activity_log"), table, checkpoint))
        seen.append({(r.day.day, r.program_id, r.peak_activities) for r in spark.read.schema(
            "day date, program_id long, peak_activities long").parquet(table).collect()})
    assert seen == [{(1, 7, 2)}, {(1, 7, 2)}, {(1, 7, 2), (2, 7, 3)}]


def test_stream_sees_the_lead_table_as_it_is_then(spark, work):
    """Made-up lead whose status changes between two arrivals."""
    leads = stored.lead_state_store(spark, os.path.join(work, "leads"))
    landing, out, checkpoint = (os.path.join(work, n) for n in ("landing", "out", "checkpoint"))
    for k, status in enumerate(["Known", "MQL"]):
        image = f'{{"m_id": 5, "email": "a@b.c", "lead_score": 1, "status": "{status}"}}'
        stored.merge_lead_batch(leads, spark.createDataFrame([("5", None, image, "u", k, k)], LEAD_CHANGES), k)
        arrived = [(10 * k + i, lead, "Open Email", "a", dt.datetime(2025, 3, 1), None, 10 * k + i, None) for i, lead in enumerate([5, 6])]
        spark.createDataFrame(arrived, ACTIVITY_LOG).coalesce(1).write.mode("append").parquet(landing)
        streaming.run_to_end(streaming.start_lookup_leads(stream(spark, landing, "activity_log"), leads, out, checkpoint))
    got = {r.activity_id: r.lead_status for r in spark.read.parquet(out).collect()}
    assert got == {0: "Known", 1: None, 10: "MQL", 11: None}


def test_window_counts_of_an_empty_feed(spark, work):
    feed = os.path.join(work, "activity_log.parquet")
    spark.createDataFrame([], ACTIVITY_LOG).write.parquet(feed)
    assert jobs.stream_program_window_counts(spark, work).count() == 0
