"""Jobs that maintain stored tables: the full batch build, appends to the raw
log, and batch-wise upserts and merges into the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.changelog import distinct_arrivals
from cadence.operators.cleaning import project_activities, unwrap_cdc, valid_activity, valid_lead
from cadence.plans import activities, dimension, fact, leads, programs
from cadence.plans.leads import LEAD_COLUMNS
from cadence.sources.store import BatchStore, append_rows, read_table, write_table
from cadence.tables import TABLE_SPECS

BUILT_TABLES = ("clean_activities", "clean_leads", "clean_programs", "enrich_activities",
                "program_activity_fact")


def build_activity_tables(spark: SparkSession, activity_log: DataFrame, lead_changes: DataFrame,
                          program_feed: DataFrame, out_dir: str) -> DataFrame:
    """Raw feeds to the five keyed tables under ``out_dir``; returns one row per
    table with its stored row count.

    Each layer is written and read back before the next is built, which cuts
    lineage (a lost executor recomputes from the stored layer, not from the raw
    feeds) and lets the dimension and fact read compact Parquet instead of
    re-running the cleaning.  Every table is replaced, so a rerun on the same
    input leaves the same rows.
    """
    root = out_dir.rstrip("/")

    def store(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{root}/{name}", TABLE_SPECS[name].key)
        return read_table(spark, f"{root}/{name}")

    acts = store("clean_activities", activities.clean_activities(activity_log))
    lds = store("clean_leads", leads.clean_leads(lead_changes))
    progs = store("clean_programs", programs.clean_programs(program_feed))
    dim = store("enrich_activities", dimension.enrich_activities(acts, lds, progs))
    store("program_activity_fact", fact.program_activity_fact(dim))
    counts = [read_table(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in BUILT_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def append_activity_batch(batch: DataFrame, log_location: str) -> None:
    """Append raw activity rows to the stored log: repeated keys and exact
    redeliveries are kept, existing rows are never rewritten."""
    append_rows(batch, log_location)


def clean_activity_store(spark: SparkSession, location: str) -> BatchStore:
    return BatchStore(spark, location, ["activity_id"], ["_seq"])


def upsert_activity_batch(store: BatchStore, raw_batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw activities into the clean-activity table: valid
    rows upsert by ``activity_id`` and the larger ``_seq`` wins, across batches
    and within the batch.  Writing the same ``batch_id`` again changes nothing."""
    rows = project_activities(distinct_arrivals(raw_batch).filter(valid_activity()))
    store.write_batch(batch_id, rows)


def clean_activity_table(store: BatchStore) -> DataFrame | None:
    return store.current(activities.CLEAN_ACTIVITY_COLUMNS)


def lead_state_store(spark: SparkSession, location: str) -> BatchStore:
    """Newest lead version per ``m_id`` by ``(source_ts_ms, _seq)``, null time lowest."""
    return BatchStore(spark, location, ["m_id"], ["source_ts_ms", "_seq"])


def merge_lead_batch(store: BatchStore, raw_batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of change envelopes into the lead state.  Invalid versions
    are stored too, so that an older change arriving later still loses to them."""
    versions = unwrap_cdc(distinct_arrivals(raw_batch)).withColumn("valid", valid_lead())
    store.write_batch(batch_id, versions)


def clean_lead_table(store: BatchStore) -> DataFrame | None:
    state = store.current()
    if state is None:
        return None
    return state.filter(F.col("valid") & F.col("m_id").isNotNull()).select(*LEAD_COLUMNS)
