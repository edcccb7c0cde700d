"""Rows that hold over a span of time: what follows a version, and what held when.

Both operators cut each key's time line into segments of a fixed length.  Rows are
ordered within a segment, and one small row per segment carries the state across, so
a key that holds a large share of all rows is spread over as many tasks as it has
segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIRST = -(1 << 62)               # segment of rows without a time, which come first


def segment_of(ts: str | Column, seconds: int) -> Column:
    """Number of the time segment that holds ``ts``; rows without a time come first."""
    return F.coalesce(F.floor(F.unix_seconds(ts) / seconds), F.lit(_FIRST))


def with_next_time(df: DataFrame, key: Sequence[str], ts: str, out: str, seconds: int = 7 * 86400) -> DataFrame:
    """Add ``out``: the ``ts`` of the key's next row, null for its last one.

    A key has at most one row per ``ts``; a null ``ts`` comes before all others."""
    cut = df.withColumn("__segment", segment_of(F.col(ts), seconds))
    firsts = cut.groupBy(*key, "__segment").agg(F.min(ts).alias("__first"))
    following = firsts.select(*key, "__segment", F.lead("__first").over(
        Window.partitionBy(*key).orderBy("__segment")).alias("__following"))
    within = F.lead(ts).over(Window.partitionBy(*key, "__segment").orderBy(F.col(ts).asc_nulls_first()))
    return cut.withColumn(out, within).join(following, [*key, "__segment"], "left").select(
        *df.columns, F.coalesce(out, "__following").alias(out))


def as_of_join(df: DataFrame, versions: DataFrame, key: Sequence[str], ts: str, columns: Sequence[str],
               since: str, seconds: int = 7 * 86400) -> DataFrame:
    """Add to each row of ``df`` the ``columns`` of the version that held at its ``ts``:
    the key's latest one with ``since`` not after ``ts``, nulls if there is none.

    A version without ``since`` holds from the start.  A key has at most one version per
    ``since``.  No row of ``df`` is dropped or repeated.
    """
    image = F.struct(*columns)
    changes = versions.select(*key, F.col(since).alias("__at"), image.alias("__version"), F.lit(None).alias("__row"))
    facts = df.select(*key, F.col(ts).alias("__at"), F.lit(None).alias("__version"), F.struct(*df.columns).alias("__row"))
    merged = changes.unionByName(facts).withColumn("__segment", segment_of(F.col("__at"), seconds))
    # A version sorts before the rows of its own instant.
    order = [F.col("__at").asc_nulls_first(), F.col("__row").isNotNull()]
    held = F.last("__version", ignorenulls=True).over(
        Window.partitionBy(*key, "__segment").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ends = merged.groupBy(*key, "__segment").agg(F.max_by("__version", F.when(
        F.col("__version").isNotNull(), F.coalesce(F.unix_micros("__at"), F.lit(_FIRST)))).alias("__last"))
    carried = ends.select(*key, "__segment", F.last("__last", ignorenulls=True).over(
        Window.partitionBy(*key).orderBy("__segment").rowsBetween(Window.unboundedPreceding, -1)).alias("__carried"))
    rows = merged.withColumn("__held", held).where("__row is not null")
    joined = rows.join(carried.where("__carried is not null"), [*key, "__segment"], "left")
    version = F.coalesce("__held", "__carried")
    return joined.select("__row.*", *[version[c].alias(c) for c in columns])
