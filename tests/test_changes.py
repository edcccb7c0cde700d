"""Changes over time: signed dimension and fact changes per batch, lead versions,
what held when, and attribution.  All rows are made up for the tests."""

import datetime as dt
import itertools
import json
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators.intervals import as_of_join, with_next_time
from cadence.operators.metrics import exact_median
from cadence.plans import activities, attribution
from cadence.plans.dimension import DIMENSION_COLUMNS
from cadence.plans.incremental import ActivityModel
from cadence.tables import ACTIVITY_LOG, LEAD_CHANGES, PROGRAM_FEED, read_raw

T0 = dt.datetime(2025, 3, 1, 10)
FEEDS = ("activity_log", "lead_changes", "program_feed")


def at(days):
    return T0 + dt.timedelta(days=days)


def lead(m_id, seq, ms, email="ana@example.com", status="Known"):
    image = {"m_id": m_id, "email": email, "first_name": "Ana", "last_name": "Lopez", "lead_score": 5, "status": status}
    return (str(m_id), None, json.dumps(image), "u", ms, seq)


def program(program_id, seq, name):
    return (json.dumps({"program_id": program_id, "name": name, "channel": "Email", "status": "Active", "workspace": "W"}), seq, at(seq))


def activity_row(activity_id, lead_id, program_id, seq):
    return (activity_id, lead_id, "Open Email", "a", at(0), {"program_id": str(program_id)}, seq, at(seq))


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    """Four batches: two activities, a rename, a change that came too late, a move."""
    model = ActivityModel(spark, str(tmp_path_factory.mktemp("model")))
    batches = [
        ([activity_row(1, 10, 7, 1), activity_row(2, 11, 7, 2)], [lead(10, 1, 500)], [program(7, 1, "Spring"), program(8, 2, "Fall")]),
        ([], [], [program(7, 3, "Spring 2")]),
        ([], [lead(10, 2, 400, email="old@example.com")], []),           # older than what is stored
        ([activity_row(2, 11, 8, 3)], [], []),
    ]
    for number, (acts, leads, programs) in enumerate(batches):
        rows = [spark.createDataFrame(r, s) for r, s in ((acts, ACTIVITY_LOG), (leads, LEAD_CHANGES), (programs, PROGRAM_FEED))]
        for _ in range(1 + (number in (1, 3))):                          # some batches run twice
            model.apply_batch(number, *rows)
            model.publish_fact(number)
    return model


def test_only_changed_rows_go_out_and_come_in(small_model):
    changes = Counter((r.batch, r.activity_id, r.sign, r.program_name) for r in small_model.dimension_changes().collect())
    assert changes == Counter([(0, 1, 1, "Spring"), (0, 2, 1, "Spring"),
                               (1, 1, -1, "Spring"), (1, 1, 1, "Spring 2"), (1, 2, -1, "Spring"), (1, 2, 1, "Spring 2"),
                               (3, 2, -1, "Spring 2"), (3, 2, 1, "Fall")])
    counts = {(r.batch, r.program_id): r.nb_activities for r in small_model.fact_changes().collect()}
    assert counts == {(0, 7): 2, (1, 7): 2, (3, 7): 1, (3, 8): 1}


def test_versions_of_other_activities_are_left_alone(small_model):
    """A batch stores versions of the activities it names only, also when a program is renamed."""
    found = {(r.batch, r.activity_id, r.sign, r.since) for r in small_model._versions().collect()}
    assert found == {(0, 1, 1, 0), (0, 2, 1, 0), (3, 2, -1, 0), (3, 2, 1, 3)}


def test_a_late_older_version_stays_replaced(spark, tmp_path):
    """Its lead and program have no say, and later changes of the current ones still count."""
    model = ActivityModel(spark, str(tmp_path / "model"))
    batches = [([activity_row(1, 10, 7, 5)], [program(7, 1, "Spring"), program(8, 2, "Fall")]), ([activity_row(1, 11, 8, 3)], []),
               ([], [program(8, 3, "Fall 2")]), ([], [program(7, 4, "Spring 2")])]
    for number, (acts, programs) in enumerate(batches):
        model.apply_batch(number, spark.createDataFrame(acts, ACTIVITY_LOG), None, spark.createDataFrame(programs, PROGRAM_FEED))
    changes = {(r.batch, r.sign, r.program_name) for r in model.dimension_changes().collect()}
    assert changes == {(0, 1, "Spring"), (3, -1, "Spring"), (3, 1, "Spring 2")}


def test_published_records_have_tombstones(small_model):
    rows = small_model.fact_records().collect()
    seen = {(r.batch, r.program_name): r.record_value and json.loads(r.record_value)["nb_activities"] for r in rows}
    assert len(rows) == len(seen)
    assert seen == {(0, "Spring"): 2, (1, "Spring"): None, (1, "Spring 2"): 2, (3, "Spring 2"): 1, (3, "Fall"): 1}
    start = int(dt.datetime(2025, 3, 1, 8, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert {r.record_key for r in rows if r.program_name == "Fall"} == {f'{{"window_start":{start},"program_name":"Fall"}}'}


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_signs_add_up_to_the_full_build(spark, tmp_path, scale, request):
    source = request.getfixturevalue(scale)
    model = ActivityModel(spark, str(tmp_path / "model"))
    feeds = [read_raw(spark, source, name) for name in FEEDS]
    for k in (0, 1, 2, 2):
        model.apply_batch(k, *[f.where(F.pmod(F.hash("_seq"), F.lit(3)) == k) for f in feeds])
    net = model.dimension_changes().groupBy(*DIMENSION_COLUMNS).agg(F.sum("sign").alias("n")).where("n != 0")
    want = jobs.enrich_activities(spark, source).withColumn("n", F.lit(1).cast("long"))
    assert net.exceptAll(want).count() == 0 and want.exceptAll(net).count() == 0
    for got, full in ((model.fact_table(), jobs.program_activity_fact(spark, source)),
                      (model.dimension_table(), jobs.enrich_activities(spark, source))):
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_as_of_join_equals_brute_force(spark):
    pick = random.Random(3)
    versions = [("hot" if k % 2 else f"k{pick.randrange(4)}", at(days) if k else None, k)
                for k, days in enumerate(pick.sample(range(400), 60))]
    rows = [(i, pick.choice(["hot", "k0", "k1", "none", None]), at(pick.randrange(-5, 420))) for i in range(400)]
    held = as_of_join(spark.createDataFrame(rows, "id long, k string, t timestamp"),
                      spark.createDataFrame(versions, "k string, since timestamp, v long"), ["k"], "t", ["v"], since="since")
    want = {}
    for i, k, t in rows:
        known = [(s or dt.datetime.min, v) for key, s, v in versions if key == k and (s is None or s <= t)]
        want[i] = max(known)[1] if known else None
    got = held.collect()
    assert len(got) == len(rows) and {r.id: r.v for r in got} == want


def test_next_time_crosses_empty_segments(spark):
    days = [None, 0, 1, 40, 41, 300]
    df = spark.createDataFrame([("a", None if d is None else at(d)) for d in days] + [("b", at(3))], "k string, t timestamp")
    got = {(r.k, r.t): r.next for r in with_next_time(df, ["k"], "t", "next").collect()}
    times = [None if d is None else at(d) for d in days]
    assert got == {**{("a", t): n for t, n in itertools.zip_longest(times, times[1:])}, ("b", at(3)): None}


def test_a_hot_lead_is_spread_over_tasks(spark):
    """One key with all rows: no task of the ordered step holds more than a part."""
    rows = spark.range(20_000).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 3600).alias("t"))
    versions = spark.createDataFrame([(1, T0, 5)], "k int, since timestamp, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        held = as_of_join(rows, versions, ["k"], "t", ["v"], since="since")
        sizes = [r["count"] for r in held.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def test_credit_equals_brute_force(spark):
    """Programs share each conversion; bounds of the 30 days count, repeats do not."""
    pick = random.Random(8)
    rows = [(pick.choice([1, 1, 1, 2, 3, None]), pick.randrange(5), pick.choice(["Open Email", "Fill Out Form"]), at(pick.randrange(0, 200)))
            for _ in range(300)]
    rows += [(9, 0, "Open Email", at(0)), (9, 1, "Fill Out Form", at(30)), (9, 2, "Fill Out Form", at(30) + dt.timedelta(microseconds=1))]
    number, credit = Counter(), defaultdict(float)
    for lead_id, _, kind, t in rows:
        if kind == "Fill Out Form" and lead_id is not None:
            programs = {p for who, p, _, u in rows if who == lead_id and t - dt.timedelta(days=30) <= u <= t}
            for p in programs:
                number[p] += 1
                credit[p] += 1 / len(programs)
    df = spark.createDataFrame(rows, "lead_id long, program_id long, activity_type string, activity_ts timestamp").withColumn(
        "program_name", F.concat(F.lit("p"), "program_id"))
    got = attribution.program_conversion_credit(df.where("lead_id is not null")).collect()
    assert {r.program_id: r.nb_conversions for r in got} == number
    assert {r.program_id: r.credit for r in got} == pytest.approx(credit)
    assert {r.program_name for r in got} == {f"p{p}" for p in number}


def test_audience_counts_a_lead_once_in_the_total(spark):
    dimension = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (2, 11), (2, None)], "program_id long, lead_id long")
    leads = spark.createDataFrame([(10, {"region": "EMEA", "industry": ""})], "m_id long, attributes map<string,string>")
    got = {(r.program_id, r.region, r.industry): (r.nb_leads, r.nb_activities) for r in attribution.program_audience(dimension, leads).collect()}
    assert got == {(1, "EMEA", ""): (1, 2), (1, "EMEA", None): (1, 2), (1, None, None): (1, 2),
                   (2, "EMEA", ""): (1, 1), (2, "EMEA", None): (1, 1), (2, "", ""): (1, 2), (2, "", None): (1, 2), (2, None, None): (2, 3),
                   (None, None, None): (2, 5)}
    assert attribution.program_audience(dimension.limit(0), leads).count() == 0


@pytest.mark.parametrize("offset,size", [(0, 3), (498, 5), (990, 30), (2000, 5), (700, 1), (0, 1000)])
def test_deep_pages_sort_only_their_range(spark, offset, size):
    pick = random.Random(1)
    keys = sorted(pick.sample(range(-10 ** 12, 10 ** 12), 400) + [7] * 200 + list(range(5000, 5400)))
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    got = activities.page_rows(df, ["k", "i"], offset, size, sort_at_most=20).collect()
    assert [tuple(r) for r in got] == [(p + 1, keys[p], p) for p in range(offset, min(offset + size, len(keys)))]
    assert activities.page_rows(df.limit(0), ["k"], offset, size).count() == 0


def test_exact_median_of_any_spread(spark):
    pick = random.Random(2)
    groups = {"one": [7], "two": [-5, 10 ** 12], "even": [pick.randrange(10 ** 6) for _ in range(400)], "odd": [pick.randrange(50) for _ in range(401)],
              "same": [3] * 1000, "apart": [0] * 10 + [10 ** 9] * 10}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("none", None)]
    found = exact_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", 1000)
    assert {r.k: r.median for r in found.collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_a_gap_of_exactly_the_limit_keeps_the_session(spark):
    minutes = [0, 30, 60, 90.001, 91, 130]
    rows = [(i, 1, "Open Email", f"asset {i}", T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)] + [(9, 2, "Fill Out Form", "form", T0)]
    rows.append((8, 1, "Fill Out Form", "tie", T0 + dt.timedelta(minutes=130)))
    found = activities.lead_sessions(spark.createDataFrame(rows, "activity_id long, lead_id long, activity_type string, primary_attribute_value string, activity_ts timestamp"))
    assert sorted((r.lead_id, r.session_start, r.nb_activities, r.nb_high_intent, r.entry_asset) for r in found.collect()) == [
        (1, T0, 3, 0, "asset 0"), (1, T0 + dt.timedelta(minutes=90.001), 2, 0, "asset 3"), (1, T0 + dt.timedelta(minutes=130), 2, 1, "asset 5"), (2, T0, 1, 1, "form")]
