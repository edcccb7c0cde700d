"""Properties of the jobs that have no reference SQL, checked on the test tables."""

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.plans import activities, activity_records, audit
from cadence.tables import read_raw


def as_text(df):
    """Maps become JSON text so that rows can be compared as sets."""
    return df.select(*[F.to_json(F.array_sort(F.map_entries(c))).alias(c)
                       if str(df.schema[c].dataType).startswith("Map") else F.col(c)
                       for c in df.columns])


def same_rows(a, b):
    a, b = as_text(a), as_text(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_change_feed_sums_to_clean_table(spark, source):
    feed = jobs.activity_change_feed(spark, source)
    cols = list(activities.CLEAN_ACTIVITY_COLUMNS)
    img = [c for c in cols if c not in ("activity_id", "_seq")]
    keyed = feed.withColumn("m", F.to_json(F.map_entries("metadata")))
    net = keyed.groupBy("activity_id", *[c for c in img if c != "metadata"], "m").agg(
        F.sum("sign").alias("n"))
    assert net.filter((F.col("n") != 0) & (F.col("n") != 1)).count() == 0
    survivors = net.filter(F.col("n") == 1).drop("n")
    clean = jobs.clean_activities(spark, source).withColumn(
        "m", F.to_json(F.map_entries("metadata"))).select(survivors.columns)
    assert survivors.exceptAll(clean).count() == 0 and clean.exceptAll(survivors).count() == 0


def test_change_feed_with_many_segments_matches_one_segment(spark, source):
    raw = read_raw(spark, source, "activity_log")
    one = activities.activity_change_feed(raw, segments=1)
    many = activities.activity_change_feed(raw, segments=37)
    assert same_rows(one, many)


def test_late_audit_segments_agree(spark, source):
    raw = read_raw(spark, source, "activity_log")
    assert same_rows(audit.late_activity_audit(raw, segments=1),
                     audit.late_activity_audit(raw, segments=53))


def test_approx_counts_within_bound(spark, source):
    exact = jobs.program_activity_fact(spark, source)
    approx = jobs.approx_program_window_counts(spark, source)
    joined = exact.join(approx, ["window_start", "program_id"], "full")
    assert joined.filter(F.col("nb_activities").isNull() | F.col("nb_activities_est").isNull()
                         ).count() == 0
    bad = joined.filter(
        ((F.col("nb_activities") <= 100) & (F.col("nb_activities_est") != F.col("nb_activities")))
        | (F.abs(F.col("nb_activities_est") - F.col("nb_activities"))
           > 0.05 * F.col("nb_activities")))
    assert bad.count() == 0


def test_publish_then_ingest_round_trip(spark, source):
    log = read_raw(spark, source, "activity_log")
    records = activity_records.publish_activity_records(log).withColumn(
        "_rowtime", F.current_timestamp())
    ingested = activity_records.ingest_activity_records(records)
    assert ingested.filter(F.col("_error").isNotNull() | F.col("_deleted")).count() == 0
    fields = ["_seq", "activity_id", "lead_id", "activity_type", "primary_attribute_value",
              "timestamp", "metadata"]
    expected = as_text(log.filter(F.col("activity_type").isNotNull()
                                  & F.col("primary_attribute_value").isNotNull()).select(
        *fields)).distinct()
    assert same_rows(ingested.select(*fields), expected)


def test_union_keeps_every_row(spark, source):
    union = jobs.union_activity_feeds(spark, source)
    n_log = read_raw(spark, source, "activity_log").count()
    decoded = jobs.ingest_activity_records(spark, source)
    assert union.filter(F.col("source") == "log").count() == n_log
    assert union.count() >= n_log + decoded.filter(
        F.col("_error").isNull() & ~F.col("_deleted")).count()


def test_compaction_rules(spark, source):
    compacted = jobs.compact_activity_records(spark, source)
    ingested = jobs.ingest_activity_records(spark, source)
    keyed = compacted.filter(F.col("key_activity_id").isNotNull())
    assert keyed.groupBy("key_activity_id").count().filter("count > 1").count() == 0
    keyless = ingested.filter(F.col("key_activity_id").isNull() & ~F.col("_deleted")
                              & F.col("_error").isNull())
    assert compacted.filter(F.col("key_activity_id").isNull()).count() == keyless.count()


def test_fact_laws(spark, source):
    fact = jobs.program_activity_fact(spark, source)
    dim = jobs.enrich_activities(spark, source)
    total = fact.agg(F.sum("nb_activities")).first()[0] or 0
    assert total == dim.count()
    daily = jobs.daily_program_counts(spark, source)
    rolled = fact.groupBy(F.date_trunc("day", "window_start").alias("window_start"),
                          "program_id").agg(F.sum("nb_activities").alias("nb_activities"))
    assert same_rows(daily.select("window_start", "program_id", "nb_activities"), rolled)
    channel = jobs.channel_window_counts(spark, source).groupBy("window_start").agg(
        F.sum("nb_activities").alias("n"))
    per_window = fact.groupBy("window_start").agg(F.sum("nb_activities").alias("n"))
    assert same_rows(channel, per_window)
    monthly = jobs.monthly_program_activity(spark, source)
    assert (monthly.agg(F.sum("nb_activities")).first()[0] or 0) == total
    series = jobs.monthly_top_series(spark, source)
    assert (series.agg(F.sum("nb_activities")).first()[0] or 0) == total
    unknown = jobs.window_counts_with_unknown(spark, source)
    known = unknown.join(jobs.clean_programs(spark, source).select("program_id"), "program_id",
                         "left_semi").select(*fact.columns)
    assert same_rows(known, fact)


def test_lookup_and_lead_reports(spark, source):
    lookup = jobs.lookup_lead_profile(spark, source)
    assert lookup.count() == jobs.clean_activities(spark, source).count()
    assert lookup.filter(F.size("leads") > 1).count() == 0
    counts = jobs.lead_high_intent_counts(spark, source)
    assert (counts.agg(F.sum("nb_activities")).first()[0] or 0) == jobs.clean_activities(
        spark, source).count()


def test_as_of_with_largest_seq_equals_clean(spark, source):
    raw = read_raw(spark, source, "activity_log")
    top = raw.agg(F.max("_seq")).first()[0]
    assert same_rows(activities.activities_as_of(raw, top), activities.clean_activities(raw))
