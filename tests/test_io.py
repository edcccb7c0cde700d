"""Stored-table helpers: bucketed tables, named models, inline values, appends."""

import datetime as dt

from pyspark.sql import functions as F

from cadence.sources.store import append_rows, define_model, write_bucketed
from cadence.streaming.windows import watermarked_distinct_counts
from cadence.tables import ACTIVITY_LOG, load_values


def rows():
    t = dt.datetime(2025, 2, 3, 10, 0)
    return [(1, 5, "Open Email", "a", t, {"program_id": "1"}, 1, t),
            (1, 5, "Open Email", "a", t, {"program_id": "1"}, 1, t),   # redelivery
            (2, 6, "Click Link", "b", t, None, 2, t)]


def test_load_values_and_append_keep_every_row(spark, tmp_path):
    df = load_values(spark, ACTIVITY_LOG, rows())
    path = str(tmp_path / "log")
    append_rows(df, path)
    append_rows(df, path)
    assert spark.read.parquet(path).count() == 6


def test_bucketed_table_and_named_models(spark, tmp_path):
    df = load_values(spark, ACTIVITY_LOG, rows())
    write_bucketed(df, "bucketed_activity_log", ["activity_id"], 4, str(tmp_path / "b"))
    assert spark.table("bucketed_activity_log").count() == 3
    define_model(df.groupBy("activity_id").count(), "per_activity")
    assert spark.sql("SELECT count(*) AS n FROM per_activity").first()["n"] == 2
    stored = define_model(df, "stored_log", "table", str(tmp_path / "m"))
    assert stored.count() == 3 and spark.table("stored_log").count() == 3


def test_watermarked_counts_on_a_stream(spark, tmp_path):
    df = load_values(spark, ACTIVITY_LOG, rows())
    landing = str(tmp_path / "landing")
    df.write.parquet(landing)
    stream = spark.readStream.schema(ACTIVITY_LOG).parquet(landing)
    counts = watermarked_distinct_counts(stream.withColumn("k", F.lit(1)), "timestamp",
                                         "4 hours", ["k"], "activity_id")
    q = (counts.writeStream.outputMode("append").format("memory").queryName("wm_counts")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    q.stop()
    # One micro-batch: the watermark never passes the only window, so nothing is emitted yet.
    assert spark.sql("SELECT * FROM wm_counts").count() == 0


def test_batch_store_compaction_keeps_the_same_current_rows(spark, tmp_path):
    from cadence.sources.store import BatchStore
    schema = "k long, v string, seq long, _deleted boolean"
    batches = [
        [(1, "a", 1, False), (2, "b", 2, False)],
        [(1, "c", 3, False), (3, "d", 4, False)],
        [(2, None, 5, True)],                                  # tombstone for key 2
        [(2, "e", 6, False), (1, "old", 0, False)],            # restore 2; stale 1 loses
    ]
    plain = BatchStore(spark, str(tmp_path / "plain"), ["k"], ["seq"])
    compacted = BatchStore(spark, str(tmp_path / "compacted"), ["k"], ["seq"])
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        plain.write_batch(i, df)
        compacted.write_batch(i, df)
        if i == 1:
            assert compacted.compact() == 1
    def current(store, upto=None):
        return sorted(tuple(r) for r in store.current(["k", "v", "seq"], upto=upto).collect())
    assert current(compacted) == current(plain) == [(1, "c", 3), (2, "e", 6), (3, "d", 4)]
    assert current(compacted, upto=2) == current(plain, upto=2)
    assert current(compacted, upto=0) == current(plain, upto=0)
    reopened = BatchStore(spark, str(tmp_path / "compacted"), ["k"], ["seq"])
    assert current(reopened) == current(plain)


def test_compaction_keeps_deletions_and_can_be_replayed(spark, tmp_path):
    from cadence.sources.store import BatchStore
    schema = "k long, v string, seq long, _deleted boolean"
    store = BatchStore(spark, str(tmp_path / "store"), ["k"], ["seq"])
    store.write_batch(0, spark.createDataFrame([(1, "a", 1, False), (2, "b", 2, False)], schema))
    store.write_batch(1, spark.createDataFrame([(2, None, 5, True)], schema))
    assert store.compact() == 1
    base = sorted((tmp_path / "store/bases/data/batch_id=1").glob("*.parquet"))
    assert BatchStore(spark, str(tmp_path / "store"), ["k"], ["seq"]).compact() == 1
    assert sorted((tmp_path / "store/bases/data/batch_id=1").glob("*.parquet")) == base
    store.write_batch(2, spark.createDataFrame([(2, "late", 4, False)], schema))   # older than the deletion
    assert [tuple(r) for r in store.current(["k", "v"]).collect()] == [(1, "a")]
