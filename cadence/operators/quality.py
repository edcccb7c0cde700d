"""Data-quality checks: key uniqueness and required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, key: Sequence[str], seq: str | None = "_seq") -> DataFrame:
    """Keys that occur in more than one row, with ``occurrences`` (rows) and
    ``arrivals`` (distinct ``seq`` among them)."""
    aggs = [F.count(F.lit(1)).alias("occurrences")]
    if seq:
        aggs.append(F.count_distinct(seq).alias("arrivals"))
    return df.groupBy(*key).agg(*aggs).filter(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """One row per column with its number of nulls (zero counts included),
    computed in one pass and unpivoted."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_count").cast("bigint").alias("null_count"))
