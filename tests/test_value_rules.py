"""One row per reading rule, with its expected value, and the tables that the record jobs store."""

import datetime as dt

from pyspark.sql import functions as F

from cadence.functions.json import json_int, parse_json
from cadence.functions.time import iso_to_timestamp
from cadence.operators.cleaning import non_blank, shred_payload
from cadence.plans import activity_records, dimension
from cadence.tables import ACTIVITY_LOG, KEYED_RECORDS


def read(spark, texts, reader):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(reader(F.col("t"))).collect()]


def test_integers_by_value(spark):
    texts = ['{"n":1.75e12}', '{"n":400.0}', '{"n":1.5}', '{"n":15e-1}', '{"n":"7"}', '{"n":true}', '{"n":1e300}']
    assert read(spark, texts, lambda t: json_int(parse_json(t), "$.n")) == [1750000000000, 400, None, None, 7, None, None]


def test_only_whole_documents_are_json(spark):
    texts = ['{"n":1} junk', '{"n":1},{"n":2}', '{"n":1', "", None, '{"n":1}] [', ' {"n":1}\n', '{"n":2,"n":1}']
    assert read(spark, texts, lambda t: json_int(parse_json(t), "$.n")) == [None] * 6 + [1, 1]


def test_payload_numbers_keep_their_text(spark):
    rows = [('{"program_id": 31005.0, "name": 1.50, "channel": "1.50", "status": {"name": 2.0}, "workspace": true}',), ('{"name": -7e2, "program_id": [1]}',)]
    got = shred_payload(spark.createDataFrame(rows, "payload string")).select("program_id", "name", "channel", "status", "workspace", "program_key").collect()
    assert [tuple(r) for r in got] == [("31005.0", "1.50", "1.50", None, "true", 31005), (None, "-7e2", None, None, None, None)]


def test_white_space_is_blank(spark):
    assert read(spark, ["\t", " \n", "", None, "\ta"], non_blank) == [False, False, False, False, True]


def test_iso_times(spark):
    texts = ["\t2024-01-31T23:59:59Z ", "2024-01-31T23:59:60Z", "2024-02-30", "2024-02-01 01:00+02:00"]
    got = read(spark, texts, lambda t: F.date_format(iso_to_timestamp(t), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2024-01-31 23:59:59", None, None, "2024-01-31 23:00:00"]


def test_ingest_quarantines_raw_records(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    # deliberately broken and deleted records, made up for this test
    rows = [('{"activity_id":1}', '{"activity_id":1,"lead_id":2.5}', 1, at), ('{"activity_id":2}', '{"activity_id":2}', 2, at),
            ('{"activity_id":3}', None, 3, at), ('{"activity_id":1}', '{"activity_id":1,"lead_id":2.5}', 1, at)]
    changes = activity_records.ingest_to_tables(spark.createDataFrame(rows, KEYED_RECORDS), str(tmp_path))
    got = {r["_seq"]: (r["activity_id"], r["_deleted"], r["_error"] is None) for r in changes.collect()}
    assert got == {1: (None, False, False), 2: (2, False, True), 3: (None, True, True)}
    kept = spark.read.parquet(f"{tmp_path}/quarantine").select("_seq", "record_key", "record_value").collect()
    assert [tuple(r) for r in kept] == [(1, '{"activity_id":1}', '{"activity_id":1,"lead_id":2.5}')]


def test_publish_counts_rejected_rows(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, 1, "open", "x", at, {}, 1, at), (2, 1, None, "x", at, {}, 2, at), (2, 1, None, "x", at, {}, 2, at)]
    published = activity_records.publish_to_folder(spark.createDataFrame(rows, ACTIVITY_LOG), str(tmp_path))
    assert [r["_seq"] for r in published.collect()] == [1]
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == [1]


def test_lead_profiles_hold_the_lead_or_nothing(spark):
    acts = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "activity_id long, lead_id long")
    leads = spark.createDataFrame([(10, "a@x", "A", "B", 5, "new")],
                                  "m_id long, email string, first_name string, last_name string, lead_score int, status string")
    got = {r["activity_id"]: [tuple(x) for x in r["leads"]] for r in dimension.lookup_lead_profile(acts, leads).collect()}
    assert got == {1: [("a@x", "A", "B", 5, "new")], 2: [], 3: []}


def test_activities_without_lead_tell_invalid_from_unknown(spark):
    acts = spark.createDataFrame([(1, 10, 7), (2, 11, 7), (3, 12, 7), (4, None, 7)], "activity_id long, lead_id long, program_id long")
    leads = spark.createDataFrame([(10, True), (11, False)], "m_id long, valid boolean")
    got = {r["activity_id"]: r["in_changes"] for r in dimension.activities_without_lead(acts, leads).collect()}
    assert got == {2: True, 3: False, 4: False}
