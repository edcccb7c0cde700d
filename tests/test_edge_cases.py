"""Hand-built rows for the cleaning, enrichment and window rules.

All names, emails and payloads below are made up for the tests.
"""

import datetime as dt

from cadence.plans import activities, dashboard, dimension, fact, leads, programs
from cadence.tables import ACTIVITY_LOG, KEYED_RECORDS, LEAD_CHANGES, PROGRAM_FEED

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def ts(minutes=0, seconds=0.0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def activity_rows(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_LOG)


def lead_rows(spark, rows):
    return spark.createDataFrame(rows, LEAD_CHANGES)


def program_rows(spark, rows):
    return spark.createDataFrame(rows, PROGRAM_FEED)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_resend_wins_by_arrival_and_invalid_resend_is_ignored(spark):
    meta = {"program_id": "7"}
    raw = activity_rows(spark, [
        (1, 10, "Open Email", "a", ts(60), meta, 1, ts(60)),
        (1, 10, "Click Link", "b", ts(0), meta, 2, ts(61)),        # earlier event time, later arrival
        (2, 10, "Open Email", "c", ts(5), meta, 3, ts(5)),
        (2, 10, None, "d", ts(6), meta, 4, ts(6)),                 # resend without a type
        (3, 11, "", " ", ts(7), None, 5, ts(7)),                   # blank text is valid
        (3, 11, "", " ", ts(7), None, 5, ts(7)),                   # exact redelivery
    ])
    got = by_key(activities.clean_activities(raw), "activity_id")
    assert got[1]["activity_type"] == "Click Link" and got[1]["_seq"] == 2
    assert got[2]["activity_type"] == "Open Email" and got[2]["_seq"] == 3
    assert got[3]["activity_type"] == "" and len(got) == 3


def lead_json(m_id, email="x@example.com", score=50, status="Known", first="Ana", **extra):
    import json
    doc = {"m_id": m_id, "email": email, "first_name": first, "last_name": "Lopez",
           "lead_score": score, "status": status, "created_at": "2024-11-26 16:45:31.944",
           "attributes": {"company": "Acme", "region": "EMEA"}}
    doc.update(extra)
    return json.dumps(doc)


def test_lead_rules(spark):
    raw = lead_rows(spark, [
        ("1", None, lead_json(1), "c", 1000, 1),
        ("1", lead_json(1), None, "d", 2000, 2),                        # delete keeps the lead
        ("2", None, lead_json(2), "c", 1000, 3),
        ("2", lead_json(2), lead_json(2, score=101), "u", 2000, 4),     # newest invalid: gone
        ("3", None, lead_json(3), "c", 1000, 5),
        ("3", lead_json(3), '{"m_id": 3, "first_name": null, "attributes": {"region": "APAC"}}',
         "u", 2000, 6),                                                 # nulled first name
        ("4", lead_json(4), '{"m_id": 4, "email": ', "u", 1000, 7),     # truncated after
        ("5", None, '{"email": "n@example.com", "status": "Known"}', "c", 1000, 8),  # no id -> 0
        ("6", None, lead_json(6, score=0), "c", 5, 9),
        ("6", None, lead_json(6, score=-1), "c", 5, 10),                # equal time: later wins
        ("7", None, lead_json(7, score=100, status=" "), "c", 1, 11),   # blank status
        ("8", None, lead_json("8", score="42"), "c", None, 12),         # integer text accepted
        ("9", None, lead_json(9, score="4.5"), "c", 1, 13),             # not an integer
    ])
    got = by_key(leads.clean_leads(raw), "m_id")
    assert 1 in got and 2 not in got
    assert got[3]["first_name"] == "Ana"                     # falls back to before
    assert got[3]["attributes"] == {"company": "", "job_title": "", "industry": "",
                                    "region": "APAC"}
    assert got[4]["email"] == "x@example.com"
    assert got[4]["attributes"] == {"company": "", "job_title": "", "industry": "", "region": ""}
    assert got[0]["lead_score"] == 0 and got[0]["created_at"] == dt.datetime(1970, 1, 1)
    assert 6 not in got and 7 not in got and 9 not in got
    assert got[8]["lead_score"] == 42
    assert got[1]["created_at"] == dt.datetime(2024, 11, 26, 16, 45, 31, 944000)
    applied = by_key(leads.clean_leads(raw, deletes="apply"), "m_id")
    assert 1 not in applied and 3 in applied
    rejected = by_key(leads.rejected_lead_versions(raw), "m_id")
    assert rejected[2]["bad_score"] and not rejected[2]["bad_email"]
    assert rejected[7]["blank_status"] and not rejected[7]["bad_score"]
    assert set(rejected) & set(got) == set()


def payload(pid, name="Spring Webinar", channel="Email", status="Active", workspace="EMEA"):
    import json
    return json.dumps({"program_id": pid, "name": name, "channel": channel, "status": status,
                       "workspace": workspace})


def test_program_rules(spark):
    raw = program_rows(spark, [
        (payload(31001), 1, ts(0)),
        (payload(31001, status="Draft"), 2, ts(1)),                   # later Draft ignored
        (payload("031002", status="draft"), 3, ts(0)),                # lower case passes
        (payload(31003, status=" Draft"), 4, ts(0)),                  # leading space passes
        (payload(31004, channel="  "), 5, ts(0)),                     # blank channel
        ('{"program_id": 31005, "name": {"x": 1}, "channel": "Web", "status": "Active"}', 6, ts(0)),
        (None, 7, ts(0)),
        ('{"program_id": 31006', 8, ts(0)),
        (payload("PRG-31007"), 9, ts(0)),
        (payload(31008, name="Old"), 10, ts(5)),
        (payload(31008, name="New"), 11, ts(5)),                      # same record time: later wins
    ])
    got = by_key(programs.clean_programs(raw), "program_id")
    assert got[31001]["status"] == "Active"
    assert got[31002]["status"] == "draft" and got[31003]["status"] == " Draft"
    assert set(got) == {31001, 31002, 31003, 31008}
    assert got[31008]["name"] == "New"
    reasons = {r["_seq"]: r["reason"] for r in programs.rejected_program_payloads(raw).collect()}
    assert reasons == {2: "draft", 5: "blank_channel", 6: "blank_name", 7: "null_payload",
                       8: "unreadable", 9: "no_id"}
    fields = by_key(programs.program_payload_fields(
        program_rows(spark, [('{"program_id": 1, "name": "[x]", "channel": [1], "status": "A"}',
                              1, ts(0))])), "_seq")
    assert fields[1]["name"] == "[x]" and fields[1]["channel"] is None
    assert fields[1]["program_id"] == "1" and fields[1]["parsed"]


def test_dimension_and_fact_windows(spark):
    raw = activity_rows(spark, [
        (1, 500, "Open Email", "a", dt.datetime(2025, 3, 1, 3, 59, 59, 999000),
         {"program_id": " 31001 "}, 1, ts(0)),
        (2, 500, "Open Email", "a", dt.datetime(2025, 3, 1, 4, 0, 0), {"program_id": "31001"},
         2, ts(0)),
        (3, 501, "Open Email", "a", dt.datetime(2025, 3, 1, 4, 1, 0), {"program_id": "31002"},
         3, ts(0)),
        (4, 501, "Open Email", "a", dt.datetime(2025, 3, 1, 4, 2, 0), {"program_id": "n/a"},
         4, ts(0)),
        (5, 501, "Open Email", "a", dt.datetime(2025, 3, 1, 4, 2, 0), {"channel": "Web"}, 5, ts(0)),
        (6, 501, "Open Email", "a", dt.datetime(2025, 3, 1, 4, 3, 0), {"program_id": "39001"},
         6, ts(0)),
    ])
    progs = program_rows(spark, [(payload(31001, name="Shared"), 1, ts(0)),
                                 (payload(31002, name="Shared"), 2, ts(0))])
    lds = lead_rows(spark, [("500", None, lead_json(500), "c", 1, 1)])
    acts = activities.clean_activities(raw)
    dim = dimension.enrich_activities(acts, leads.clean_leads(lds), programs.clean_programs(progs))
    rows = by_key(dim, "activity_id")
    assert set(rows) == {1, 2, 3}
    assert rows[1]["lead_email"] == "x@example.com" and rows[3]["lead_email"] is None
    f = fact.program_activity_fact(dim).orderBy("window_start", "program_id").collect()
    assert [(r["window_start"].hour, r["program_id"], r["nb_activities"]) for r in f] == [
        (0, 31001, 1), (4, 31001, 1), (4, 31002, 1)]
    named = fact.fact_by_name(fact.program_activity_fact(dim)).collect()
    assert sorted((r["window_start"].hour, r["program_id"]) for r in named) == [
        (0, 31001), (4, 31002)]
    refs = {r["activity_id"]: r["status"] for r in dimension.activity_program_refs(
        acts, programs.clean_programs(progs)).collect()}
    assert refs == {1: "ok", 2: "ok", 3: "ok", 4: "not_integer", 5: "missing", 6: "no_program"}


def fact_rows(spark, rows):
    return spark.createDataFrame(
        rows, "window_start timestamp, window_end timestamp, program_id bigint, "
              "program_name string, nb_activities bigint")


def test_summary_peak_is_single_row_and_empty_input(spark):
    w = dt.datetime(2025, 1, 1)
    f = fact_rows(spark, [(w, w, 1, "A", 3), (w + dt.timedelta(hours=4), w, 1, "A", 3),
                          (w, w, 2, "B", 5)])
    s = dashboard.fact_summary(f).first()
    assert (s["row_count"], s["distinct_programs"], s["sum_nb_activities"],
            s["max_nb_activities"], s["top_program_name"], s["top_program_nb"]) == (
        3, 2, 11, 5, "B", 5)
    top = dashboard.top_programs(dashboard.program_totals(
        dashboard.monthly_program_activity(f))).collect()
    assert [(r["rank"], r["program_name"]) for r in top] == [(1, "A"), (2, "B")]
    empty = dashboard.fact_summary(fact_rows(spark, [])).first()
    assert tuple(empty) == (0, 0, 0, 0, None, 0)


def test_top_series_with_real_other_and_month_gaps(spark):
    rows = []
    names = ["Other", "P1", "P2", "P3", "P4", "P5", "P6", "P7", "P8"]
    for i, n in enumerate(names):
        rows.append((dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), i, n, 100 - i))
    # P8 ties P7 on total (93) and loses on name, so it falls into the remainder.
    rows.append((dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1), 8, "P8", 1))
    f = fact_rows(spark, rows)
    monthly = dashboard.monthly_program_activity(f)
    series = dashboard.monthly_top_series(monthly).orderBy("month", "series_rank").collect()
    assert {r["month"] for r in series} == {"2025-01", "2025-03"}
    labels = {(r["series_rank"], r["program_name"]) for r in series}
    assert (1, "Other") in labels and (9, "Other") in labels and len(labels) == 9
    march = {r["series_rank"]: r["nb_activities"] for r in series if r["month"] == "2025-03"}
    assert march[9] == 1 and sum(march.values()) == 1
    hist = dashboard.dashboard_histogram(dashboard.monthly_top_series(monthly)).first()
    assert hist["histogram_months"] == ["2025-01", "2025-03"]
    assert [s["program_name"] for s in hist["histogram_series"]][0] == "Other"
    assert hist["histogram_series"][-1]["values"] == [92, 1]
    empty = dashboard.dashboard_histogram(dashboard.monthly_top_series(
        dashboard.monthly_program_activity(fact_rows(spark, [])))).first()
    assert empty["histogram_months"] == [] and empty["histogram_series"] == []


def record_rows(spark, rows):
    return spark.createDataFrame(rows, KEYED_RECORDS)


def test_fact_records_snapshot_months_and_identity(spark):
    k = '{"window_start": 1706745600000, "program_name": "A"}'
    v = '{"window_start": %s, "window_end": 0, "program_id": 1, "program_name": "A", "nb_activities": %s}'
    raw = record_rows(spark, [
        (k, v % ("1706745600000", "3"), 1, ts(0)),
        (k, None, 2, ts(1)),                                      # tombstone
        (k, v % ("1706745600000", '"7"'), 3, ts(2)),              # restored, count as text
        (k, v % ("1706745600000", "9"), 4, ts(3)),
        (None, v % ('"2024-02-01T00:30:00+02:00"', "-1"), 5, ts(4)),
        ("other", "[1, 2]", 6, ts(5)),                            # not an object: error
        ("junk", v % ("1706745600", '"x"'), 7, ts(6)),
        ("junk", v % ("1706745600", '"x"'), 7, ts(6)),            # redelivery
        (None, None, 8, ts(7)),                                   # keyless tombstone
        ('{"b": 2, "a": null}', '{"window_start": "bad"}', 9, ts(8)),
    ])
    snap = by_key(dashboard.fact_record_snapshot(raw), "row_key")
    assert snap[k]["nb_activities"] == 9 and snap[k]["first_seq"] == 3
    assert snap[k]["month"] == "2024-02"
    assert snap["anon:5"]["month"] == "2024-01" and snap["anon:5"]["nb_activities"] == -1
    assert snap["junk"]["nb_activities"] == 0 and snap["junk"]["month"] == "2024-02"
    assert "other" not in snap and len(snap) == 4
    months = {r["_seq"]: r["month"] for r in dashboard.fact_record_months(raw).collect()}
    assert months[9] is None and 6 not in months and 2 not in months
    ident = {r["_seq"]: (r["identity"], r["source"])
             for r in dashboard.fact_record_identity(raw).collect()}
    assert ident[1] == ("1706745600000|A", "value")
    assert ident[2] == ("program_name=A|window_start=1706745600000", "key_fields")
    assert ident[8] == ("__anon_8", "anonymous")
    assert ident[6] == ("other", "key_text")
    assert ident[9] == ("a=None|b=2", "key_fields")
    metrics = dashboard.record_dashboard_metrics(dashboard.fact_record_snapshot(raw)).first()
    assert (metrics["row_count"], metrics["top_program_nb"], metrics["top_program_name"]) == (
        4, 9, "A")
    stats = dashboard.ingest_stats(raw).first()
    assert (stats["messages_total"], stats["errors_total"]) == (8, 1)
    assert stats["last_message_ts_iso"] == ts(8).strftime("%Y-%m-%dT%H:%M:%SZ")
