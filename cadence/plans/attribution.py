"""Which programs reach leads, and which of them lead to high-intent activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.changelog import distinct_arrivals
from cadence.operators.cleaning import program_ref
from cadence.operators.entities import high_intent, roi
from cadence.operators.intervals import as_of_join, segment_of

LOOKBACK_DAYS = 30


def program_conversion_credit(dimension: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Share each high-intent activity (conversion) equally among the programs that
    touched its lead in the ``days`` before it, bounds included.

    No conversion meets its touches.  A program covers a lead from its first touch until
    ``days`` after its last, with breaks where touches lie further apart, and touches in
    one slice of ``days`` leave no break between them, so the first and last of a slice
    say it all.  The number of covering programs is a step function of time.  Conversions
    are counted per step, and a running sum over the steps gives each program its share
    as the difference between the end and the start of its spans.  Only the few steps of
    a lead are ever ordered in one task.
    """
    span = F.expr(f"INTERVAL {days} DAYS")
    lead, program = ["lead_id"], ["lead_id", "program_id"]
    touches = dimension.select(*program, "activity_ts", segment_of("activity_ts", days * 86400).alias("slice"))
    slices = touches.groupBy(*program, "slice").agg(F.min("activity_ts").alias("first"), F.max("activity_ts").alias("last"))
    in_order = Window.partitionBy(*program).orderBy("slice")
    spans = slices.select(*program, "first", "last", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    past_end = F.col("last") + span + F.expr("INTERVAL 1 MICROSECOND")
    bounds = spans.select(*program, F.explode(F.array(
        F.struct(F.when(F.col("before").isNull() | (F.col("before") + span < F.col("first")), F.col("first")).alias("at"), F.lit(1).alias("step")),
        F.struct(F.when(F.col("after").isNull() | (F.col("last") + span < F.col("after")), past_end).alias("at"), F.lit(-1).alias("step")),
    )).alias("bound")).select(*program, "bound.*").where("at is not null")

    steps = bounds.groupBy(*lead, "at").agg(F.sum("step").alias("step"))
    conversions = dimension.where(high_intent(F.col("activity_type"))).groupBy(*lead, "activity_ts").agg(F.count(F.lit(1)).alias("n"))
    counted = as_of_join(conversions, steps.withColumn("since", F.col("at")), lead, "activity_ts", ["at"], since="since")
    counted = counted.groupBy(*lead, "at").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy(*lead).orderBy("at")
    covering = F.sum("step").over(earlier)
    so_far = steps.join(counted, [*lead, "at"], "left").fillna(0, ["n"]).withColumn("covering", covering).withColumn(
        "worth", F.when(F.col("n") > 0, F.col("n") / F.col("covering")).otherwise(0.0))
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    so_far = so_far.select(*lead, "at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"),
                           F.coalesce(F.sum("worth").over(before), F.lit(0.0)).alias("worth"))
    credit = bounds.join(so_far, [*lead, "at"]).groupBy("program_id").agg(
        (-F.sum(F.col("step") * F.col("n"))).alias("nb_conversions"), (-F.sum(F.col("step") * F.col("worth"))).alias("credit"))
    names = dimension.groupBy("program_id").agg(F.any_value("program_name").alias("program_name"))
    return credit.where("nb_conversions > 0").join(names, "program_id").select("program_id", "program_name", "nb_conversions", "credit")


def program_audience(dimension: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct leads and activities per program, region and industry of the leads, with
    subtotals per program and region, per program, and over everything (nulls: all).

    Rows are first added up per program and lead, so a busy lead is a row per program
    from then on.  A lead has one region and industry; counting those rows thus counts
    distinct leads at every level but the last, for which each lead counts once.
    """
    pairs = dimension.groupBy("program_id", "lead_id").agg(F.count(F.lit(1)).alias("n"))
    known = leads.select(F.col("m_id").alias("lead_id"), *[F.col("attributes")[c].alias(c) for c in ("region", "industry")])
    once = F.row_number().over(Window.partitionBy("lead_id").orderBy("program_id")) == 1
    audience = pairs.join(known, "lead_id", "left").fillna("", ["region", "industry"]).withColumn("once", once)
    lead = F.col("lead_id").isNotNull()
    levels = audience.rollup("program_id", "region", "industry").agg(
        F.grouping_id().alias("level"), F.count_if(lead).alias("nb_leads"), F.count_if(lead & F.col("once")).alias("nb_all_leads"),
        F.sum("n").alias("nb_activities"))
    return levels.where("nb_activities > 0").select(
        "program_id", "region", "industry", F.when(F.col("level") == 7, F.col("nb_all_leads")).otherwise(F.col("nb_leads")).alias("nb_leads"),
        "nb_activities")


def lead_first_touch_program(activities: DataFrame, programs: DataFrame) -> DataFrame:
    """Each lead's earliest activity (ties: the smallest id) and its program, if any."""
    first = activities.groupBy("lead_id").agg(F.min(F.struct("activity_ts", "activity_id", program_ref().alias("program_id"))).alias("first"))
    named = programs.select("program_id", F.col("name").alias("program_name"))
    return first.select("lead_id", "first.activity_id", "first.activity_ts", "first.program_id").join(named, "program_id", "left").select(
        "lead_id", "activity_id", "activity_ts", "program_id", "program_name")


def program_roi(bookings: DataFrame, programs: DataFrame) -> DataFrame:
    """Booked revenue and cost of every clean program and its return on investment,
    ``(revenue - cost) / cost``, or 0 where nothing was spent."""
    amounts = distinct_arrivals(bookings).where("program_id is not null").groupBy("program_id").agg(
        F.sum("revenue_cents").alias("revenue_cents"), F.sum("cost_cents").alias("cost_cents"))
    booked = programs.select("program_id", F.col("name").alias("program_name")).join(amounts, "program_id", "left").fillna(
        0, ["revenue_cents", "cost_cents"])
    return booked.withColumn("roi", roi(F.col("revenue_cents"), F.col("cost_cents")))


def program_payback(bookings: DataFrame, programs: DataFrame) -> DataFrame:
    """Booked revenue and cost of every booked program, and the first day from which its
    balance is never negative again at a day's end (null if it ends negative)."""
    booked = distinct_arrivals(bookings).where("program_id is not null").fillna(0, ["revenue_cents", "cost_cents"])
    daily = booked.groupBy("program_id", F.to_date("_rowtime").alias("day")).agg(
        F.sum("revenue_cents").alias("revenue_cents"), F.sum("cost_cents").alias("cost_cents"))
    balance = F.sum(F.col("revenue_cents") - F.col("cost_cents")).over(Window.partitionBy("program_id").orderBy("day"))
    lowest_later = F.min("balance").over(Window.partitionBy("program_id").orderBy(F.desc("day")))
    days = daily.withColumn("balance", balance).withColumn("covered", lowest_later >= 0)
    totals = days.groupBy("program_id").agg(F.sum("revenue_cents").alias("revenue_cents"), F.sum("cost_cents").alias("cost_cents"),
                                            F.min(F.when(F.col("covered"), F.col("day"))).alias("payback_day"))
    named = programs.select("program_id", F.col("name").alias("program_name"))
    return totals.join(named, "program_id", "left").select("program_id", "program_name", "revenue_cents", "cost_cents", "payback_day")
