"""Aggregations: window counts, dashboard summaries, monthly series and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import utc_month

# Sketch size for approximate distinct counts: counts are exact up to about
# 2^14 distinct ids per group, and larger ones have a relative standard error
# near 0.8%.
THETA_LG_ENTRIES = 14


def tumbling_distinct_count(df: DataFrame, ts: str, size: str, keys: Sequence[Column | str],
                            id_col: str, out: str = "nb_activities",
                            ids_unique: bool = False) -> DataFrame:
    """Distinct ``id_col`` per tumbling window of ``size`` (aligned to the epoch)
    and ``keys``.  Empty windows give no row.  When ``ids_unique`` is set the
    input holds each id once, so a row count is the distinct count and the extra
    de-duplicating shuffle is skipped."""
    count = F.count(F.lit(1)) if ids_unique else F.count_distinct(id_col)
    grouped = df.groupBy(F.window(ts, size).alias("__w"), *keys).agg(count.alias(out))
    rest = [c for c in grouped.columns if c not in ("__w", out)]
    return grouped.select(F.col("__w.start").alias("window_start"),
                          F.col("__w.end").alias("window_end"), *rest, F.col(out))


def tumbling_approx_count(df: DataFrame, ts: str, size: str, keys: Sequence[Column | str],
                          id_col: str, out: str = "nb_activities_est",
                          lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Approximate distinct ``id_col`` per window and keys from a mergeable theta
    sketch: bounded memory per group, exact for small groups, and repeats of an
    id never raise the estimate."""
    grouped = df.groupBy(F.window(ts, size).alias("__w"), *keys).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(id_col, lg_entries)).cast("double").alias(out))
    rest = [c for c in grouped.columns if c not in ("__w", out)]
    return grouped.select(F.col("__w.start").alias("window_start"),
                          F.col("__w.end").alias("window_end"), *rest, F.col(out))


def peak_row(n: Column, name: Column, tie: Sequence[Column]) -> tuple[Column, Column]:
    """Name and count of the single row with the largest ``n`` (ties by ``tie``,
    largest wins) as aggregate expressions: (null, 0) without rows."""
    best = F.max_by(F.struct(name.alias("name"), n.alias("n")), F.struct(n, *tie))
    return best["name"], F.coalesce(best["n"], F.lit(0)).cast("bigint")


def summary(rows: DataFrame, n: str, name: str, tie: Sequence[Column],
            peak_filter: Column | None = None) -> DataFrame:
    """One-row dashboard summary: row count, distinct non-null names, sum and
    max of ``n`` (0 when empty) and the peak row's name and count."""
    peak_n = F.col(n) if peak_filter is None else F.when(peak_filter, F.col(n))
    top_name, top_nb = peak_row(peak_n, F.when(peak_n.isNotNull(), F.col(name)),
                                [F.when(peak_n.isNotNull(), t) for t in tie])
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(name)).alias("distinct_programs"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("sum_nb_activities"),
        F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias("max_nb_activities"),
        top_name.alias("top_program_name"), top_nb.alias("top_program_nb"))


def monthly_activity(rows: DataFrame, month: Column, name: Column, n: str = "nb_activities"
                     ) -> DataFrame:
    """Sum of ``n`` per month and name (a null name counts as ``'UNKNOWN'``)."""
    return (rows.groupBy(month.alias("month"),
                         F.coalesce(name, F.lit("UNKNOWN")).alias("program_name"))
            .agg(F.sum(n).cast("bigint").alias("nb_activities")))


def window_month(ts: str = "window_start") -> Column:
    return utc_month(F.col(ts))


def program_totals(monthly: DataFrame) -> DataFrame:
    """Total per program name over all months."""
    return monthly.groupBy("program_name").agg(F.sum("nb_activities").cast("bigint").alias("total"))


def top_k(totals: DataFrame, k: int = 8) -> DataFrame:
    """First ``k`` names by total descending, then name ascending (binary order),
    with ``rank`` 1..k.  Planned as a per-partition top-k and one small merge."""
    top = totals.orderBy(F.col("total").desc(), F.col("program_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("program_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "program_name", "total")


def top_k_with_other(monthly: DataFrame, k: int = 8) -> DataFrame:
    """Long-form histogram: series 1..k are the top names, series k+1 ``'Other'``
    sums the remaining names per month (present only if such names exist).
    Every series gets every observed month, zero-filled.

    One query: the top names (at most ``k`` rows, so safe to broadcast) label
    the monthly rows; the list of series (at most ``k + 1`` entries) is a scalar
    subquery that each observed month explodes into its grid rows.
    """
    top = top_k(program_totals(monthly), k).select("program_name", "rank")
    labelled = monthly.join(F.broadcast(top), "program_name", "left").select(
        "month",
        F.coalesce(F.col("rank"), F.lit(k + 1)).cast("int").alias("series_rank"),
        F.when(F.col("rank").isNull(), F.lit("Other")).otherwise(F.col("program_name"))
        .alias("program_name"),
        "nb_activities")
    sums = labelled.groupBy("month", "series_rank", "program_name").agg(
        F.sum("nb_activities").cast("bigint").alias("nb_activities"))
    series = sums.agg(F.sort_array(F.collect_set(F.struct("series_rank", "program_name")))
                      ).scalar()
    grid = sums.select("month").distinct().select("month", F.explode(series).alias("__s"))
    grid = grid.select("month", "__s.series_rank", "__s.program_name")
    out = grid.join(sums.drop("program_name"), ["month", "series_rank"], "left")
    return out.select("month", "series_rank", "program_name",
                      F.coalesce("nb_activities", F.lit(0)).cast("bigint").alias("nb_activities"))


def histogram_arrays(series: DataFrame) -> DataFrame:
    """One row: ascending months and, per series in rank order, its values for
    those months (the input has every series for every month).  Empty input
    gives two empty arrays."""
    per_series = series.groupBy("series_rank", "program_name").agg(
        F.sort_array(F.collect_list(F.struct("month", "nb_activities"))).alias("__v"))
    per_series = per_series.select(F.struct(
        "series_rank",
        F.struct(F.col("program_name"),
                 F.transform("__v", lambda x: x["nb_activities"]).alias("values")).alias("s"),
        F.transform("__v", lambda x: x["month"]).alias("months")).alias("__e"))
    listed = per_series.agg(F.sort_array(F.collect_list("__e")).alias("__l"))
    return listed.select(
        F.coalesce(F.try_element_at("__l", F.lit(1))["months"], F.array().cast("array<string>"))
        .alias("histogram_months"),
        F.transform("__l", lambda x: x["s"]).alias("histogram_series"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, width: int, out: str = "median") -> DataFrame:
    """Exact median of the whole numbers in ``value`` per key, the mean of the middle two.

    Counts per range of ``width`` numbers tell which ranges hold the middle; only their
    numbers are counted one by one, so a frequent key is never gathered in one task.
    Null values do not count, and a key without others gives no row."""
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("__value"), F.expr(f"`{value}` div {width}").alias("__range"))
    ranges = rows.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.withColumn("__upto", F.sum("__n").over(upto)).withColumn("__all", F.sum("__n").over(Window.partitionBy(*keys)))
    middle = "__upto >= (__all + 1) div 2 and __upto - __n < __all div 2 + 1"
    placed = placed.where(middle).select(*keys, "__range", "__all", (F.col("__upto") - F.col("__n")).alias("__before"))
    values = rows.join(placed, [*keys, "__range"]).groupBy(*keys, "__range", "__value", "__all", "__before").agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(*keys, "__range").orderBy("__value").rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("__upto", F.col("__before") + F.sum("__n").over(upto)).where(middle)
    return values.groupBy(*keys).agg(((F.min("__value") + F.max("__value")) / 2).alias(out))
