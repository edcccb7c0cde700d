"""Incremental maintenance of the activity dimension and the program fact.

Every batch of raw rows is cleaned row by row and kept in folders of its own
(``<table>/batch=<n>``).  The batch then revises only what depends on it: the
activities it names, and those whose lead or program it changed.  For these the
dimension row before and after the batch is built in one pass, and rows that differ
are stored as signed changes: -1 takes the old row out, +1 brings the new one in.
Summing signs per window and program moves the fact by the same amounts.

Activity versions are signed in the same way, so that the activities of a changed lead
or program are found without ranking all versions again.

A batch reads only earlier batches and itself and replaces only its own folders,
so running it again, after a failure, leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import epoch_millis, window_bounds
from cadence.operators.changelog import latest_per_key, net_changes, states_around
from cadence.operators.cleaning import program_ref, project_activities, valid_activity
from cadence.operators.enrichment import LEAD_COLUMNS, PROGRAM_COLUMNS, join_leads, join_programs
from cadence.plans.dimension import DIMENSION_COLUMNS
from cadence.plans.fact import FACT_COLUMNS, FACT_WINDOW
from cadence.plans.leads import lead_versions
from cadence.plans.programs import program_versions
from cadence.sources.store import read_or_empty
from cadence.tables import ACTIVITY_VERSIONS, DIMENSION_CHANGES, FACT_CHANGES, RAW_SCHEMAS

ACTIVITY_COLUMNS = ("lead_id", "activity_type", "primary_attribute_value", "activity_ts", "program_id")


def _named(df: DataFrame, key: str, batch: int) -> DataFrame:
    """All versions of the keys that occur in this batch."""
    return df.join(df.where(F.col("batch") == batch).select(key).distinct(), key, "left_semi")


def _lead_states(df: DataFrame, batch: int) -> DataFrame:
    return states_around(df, batch, ["m_id"], ["source_ts_ms", "_seq"], [*LEAD_COLUMNS, "valid"]).where("valid").drop("valid")


def _program_states(df: DataFrame, batch: int) -> DataFrame:
    return states_around(df, batch, ["program_id"], ["_rowtime", "_seq"], [*PROGRAM_COLUMNS])


def _changed(states: DataFrame, key: str, name: str) -> DataFrame:
    """Keys whose states before and with the batch differ."""
    differing = net_changes(states, [c for c in states.columns if c != "sign"])
    return differing.select(F.col(key).alias(name)).distinct()


class ActivityModel:
    """Change tables of the dimension and the fact under one folder.

    Batch numbers must increase; only the latest batch may be run again.
    """

    def __init__(self, spark: SparkSession, location: str, window: str = FACT_WINDOW):
        self.spark = spark
        self.root = location.rstrip("/")
        self.window = window

    # -- reading ---------------------------------------------------------------------

    def dimension_changes(self) -> DataFrame:
        """Signed dimension rows with the ``batch`` that caused them."""
        return read_or_empty(self.spark, f"{self.root}/dimension_changes", DIMENSION_CHANGES)

    def dimension_table(self) -> DataFrame:
        """The dimension after the last batch: each activity's newest row, unless taken out."""
        newest = latest_per_key(self.dimension_changes(), ["activity_id"], [F.desc("batch"), F.desc("sign")])
        return newest.where("sign = 1").select(*DIMENSION_COLUMNS)

    def fact_changes(self) -> DataFrame:
        """Revised fact rows per ``batch``; a count of 0 means that the row vanished."""
        return read_or_empty(self.spark, f"{self.root}/fact_changes", FACT_CHANGES)

    def fact_table(self) -> DataFrame:
        """The fact after the last batch."""
        newest = latest_per_key(self.fact_changes(), ["window_start", "program_id"], [F.desc("batch")])
        return newest.where("nb_activities > 0").select(*FACT_COLUMNS)

    def fact_records(self) -> DataFrame:
        """Published fact records, as :meth:`publish_fact` appended them."""
        return self.spark.read.parquet(f"{self.root}/fact_records")

    # -- writing ---------------------------------------------------------------------

    def apply_batch(self, batch: int, activity_rows: DataFrame | None, lead_rows: DataFrame | None,
                    program_rows: DataFrame | None) -> None:
        """Store one batch of raw rows (None: no rows) and revise dimension and fact."""
        def rows(df: DataFrame | None, feed: str) -> DataFrame:
            return self.spark.createDataFrame([], RAW_SCHEMAS[feed]) if df is None else df

        activities = project_activities(rows(activity_rows, "activity_log").where(valid_activity()))
        versions = lead_versions(rows(lead_rows, "lead_changes"))
        programs = program_versions(rows(program_rows, "program_feed")).where("reason is null")
        self._write(activities.where("activity_id is not null").withColumn("program_id", program_ref()).drop("metadata"), "activities", batch)
        self._write(versions.where("m_id is not null"), "leads", batch)
        self._write(programs.drop("program_id").withColumnRenamed("program_key", "program_id"), "programs", batch)
        self._write(self._revised_versions(batch), "activity_versions", batch)
        self._write(self._changed_leads(batch), "changed_leads", batch)
        self._write(self._revised_dimension(batch), "dimension_changes", batch)
        self._write(self._revised_fact(batch), "fact_changes", batch)

    def publish_fact(self, batch: int) -> None:
        """Append a keyed record for each window and program name whose row ``batch``
        changed, with a null value (tombstone) where the row vanished.

        Among programs that share a name in a window, the one with the highest id
        gives the row, as in the stored fact by name.
        """
        history = self.fact_changes().where(F.col("batch") <= batch)
        windows = history.where(F.col("batch") == batch).select("window_start").distinct()
        states = states_around(history.join(windows, "window_start", "left_semi"), batch, ["window_start", "program_id"],
                               ["batch"], ["window_end", "program_name", "nb_activities"])
        named = latest_per_key(states.where("nb_activities > 0"), ["sign", "window_start", "program_name"], [F.desc("program_id")])
        start, end = (epoch_millis(F.col(c)).alias(c) for c in ("window_start", "window_end"))
        value = F.to_json(F.struct(start, end, "program_id", "program_name", "nb_activities"))
        records = net_changes(named, FACT_COLUMNS).groupBy("window_start", "program_name").agg(
            F.max(F.when(F.col("sign") > 0, value)).alias("record_value"))
        self._write(records.select("window_start", "program_name", F.to_json(F.struct(start, "program_name")).alias("record_key"),
                                   "record_value"), "fact_records", batch)

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={int(batch)}")

    def _stored(self, name: str, batch: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("batch") <= batch)

    def _versions(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/activity_versions", ACTIVITY_VERSIONS)

    def _revised_versions(self, batch: int) -> DataFrame:
        """For each activity that the batch names, the version held before it (sign -1,
        ``since`` the batch that stored it) and the newest one from now on (sign 1)."""
        arrived = self._stored("activities", batch).where(F.col("batch") == batch)
        held = self._versions().where((F.col("batch") < batch) & (F.col("sign") == 1)).join(arrived.select("activity_id"), "activity_id", "left_semi")
        columns = ["activity_id", "_seq", *ACTIVITY_COLUMNS, "batch"]
        history = held.select(*columns).unionByName(arrived.select(*columns)).withColumn("since", F.col("batch")).withColumn("seq", F.col("_seq"))
        return states_around(history, batch, ["activity_id"], ["_seq", "batch"], ["seq", *ACTIVITY_COLUMNS, "since"]).withColumnRenamed("seq", "_seq")

    def _changed_leads(self, batch: int) -> DataFrame:
        """Leads whose row differs from the one before the batch."""
        return _changed(_lead_states(_named(self._stored("leads", batch), "m_id", batch), batch), "m_id", "lead_id")

    def _revised_dimension(self, batch: int) -> DataFrame:
        leads, programs, versions = self._stored("leads", batch), self._stored("programs", batch), self._versions()
        lead_changed = self._stored("changed_leads", batch).where(F.col("batch") == batch).select("lead_id", F.lit(True).alias("lead_changed"))
        program_changed = _changed(_program_states(_named(programs, "program_id", batch), batch), "program_id", "program_id").withColumn("program_changed", F.lit(True))
        dependent = versions.where((F.col("batch") < batch) & (F.col("sign") == 1)).join(lead_changed, "lead_id", "left").join(
            program_changed, "program_id", "left").where("lead_changed or program_changed")
        replaced = versions.where((F.col("batch") <= batch) & (F.col("sign") == -1)).select("activity_id", F.col("since").alias("batch"))
        columns = ["activity_id", "sign", *ACTIVITY_COLUMNS]
        unmoved = dependent.join(replaced, ["activity_id", "batch"], "left_anti").withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1))))
        states = versions.where(F.col("batch") == batch).select(*columns).unionByName(unmoved.select(*columns)).where("program_id is not null")
        joined = join_leads(join_programs(states, _program_states(programs, batch), by=["sign"]), _lead_states(leads, batch), by=["sign"])
        return net_changes(joined, DIMENSION_COLUMNS)

    def _revised_fact(self, batch: int) -> DataFrame:
        start, end = window_bounds(F.col("activity_ts"), self.window)
        keys = ["window_start", "window_end", "program_id"]
        moved = self.dimension_changes().where(F.col("batch") == batch).groupBy(
            start.alias("window_start"), end.alias("window_end"), "program_id").agg(
            F.sum("sign").alias("moved"), F.max(F.when(F.col("sign") > 0, F.col("program_name"))).alias("new_name"))
        earlier = self.fact_changes().where(F.col("batch") < batch).join(moved.select(*keys), keys, "left_semi")
        before = latest_per_key(earlier, keys, [F.desc("batch")]).select(*keys, "program_name", "nb_activities")
        count = F.coalesce("nb_activities", F.lit(0)) + F.col("moved")
        name = F.coalesce("new_name", "program_name")
        return moved.join(before, keys, "left").where((F.col("moved") != 0) | ~name.eqNullSafe(F.col("program_name"))).select(
            *keys, name.alias("program_name"), count.alias("nb_activities"))

