"""Plan checks: jobs stay inside the JVM and the flagship plan has the shape it
is designed for."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators.enrichment import join_leads
from cadence.plans import dimension

BATCH_JOBS = [
    "clean_activities", "clean_leads", "clean_programs", "enrich_activities",
    "program_activity_fact", "fact_summary", "monthly_top_series", "dashboard_histogram",
    "fact_record_snapshot", "ingest_activity_records", "compact_activity_records",
    "activity_change_feed", "late_activity_audit", "approx_program_window_counts",
    "lookup_lead_profile", "union_activity_feeds", "lead_display_names", "program_totals",
    "fill_activity_defaults",
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in text


def test_flagship_plan_shape(spark, sf_small):
    text = plan_text(jobs.program_activity_fact(spark, sf_small))
    assert "PushedFilters: [IsNotNull(activity_type), IsNotNull(primary_attribute_value)]" in text
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BroadcastHashJoin" in text
    # Only the columns the count needs are read from the activity log.
    scan = text[text.index("activity_log.parquet"):]
    schema = scan[scan.index("ReadSchema:"):].splitlines()[0]
    assert "lead_id" not in schema and "_rowtime" not in schema


@pytest.mark.parametrize("join", ["enrich", "lookup", "without_lead"])
def test_hot_lead_is_split(spark, sf_mid, join):
    """A lead that holds many activities spreads over several tasks once leads are too
    large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    leads = jobs.clean_leads(spark, sf_mid)
    acts = jobs.activity_programs(spark, sf_mid)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = {"enrich": lambda: join_leads(acts, leads),
                  "lookup": lambda: dimension.lookup_lead_profile(acts, leads),
                  "without_lead": lambda: dimension.activities_without_lead(acts, leads.select("m_id", F.lit(True).alias("valid"))),
                  }[join]()
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert any("skew=true" in line and "lead_id" in line for line in final.splitlines()), final[:3000]
