"""Keyed changelogs: newest version per key, tombstones, signed change feeds and
arrival-order prefix scans.

All of these avoid one-task bottlenecks on a hot key: the newest-per-key filter
is planned with a partial (map-side) group limit, so each task ships at most one
row per key to the shuffle, and order-dependent scans split each key's history
into arrival-order segments that are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANK = "__rank"


def latest_per_key(df: DataFrame, key: Sequence[str | Column], order: Sequence[Column]
                   ) -> DataFrame:
    """Keep the first row of each key under ``order`` (give descending columns
    for "newest").  Spark plans ``row_number() == 1`` as a partial group limit
    before the shuffle and a final one after it, so a hot key ships at most one
    row per task."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def distinct_arrivals(df: DataFrame, seq: str = "_seq") -> DataFrame:
    """One row per arrival position; redelivered copies share ``seq`` and are
    identical, so any copy will do.  Copies are combined map-side before the
    shuffle, so a heavily redelivered record costs one row per task."""
    others = [c for c in df.columns if c != seq]
    return df.groupBy(seq).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def compact_changelog(df: DataFrame, key: Sequence[str], seq: str = "_seq",
                      deleted: str = "_deleted", ignored: Column | None = None) -> DataFrame:
    """Current state of a keyed changelog: the last record per key wins; a
    tombstone (``deleted`` true) removes the key, a later value restores it.
    Rows whose key is entirely null are not keyed: each value row stays.
    Rows flagged ``ignored`` (e.g. undecodable records) never take part.

    One ranking pass: keyless rows form singleton groups, and ignored rows sort
    last and are filtered after ranking (a filter placed before the window would
    be pushed below the projections that compute it and evaluate them twice).
    """
    has_key = F.lit(False)
    for k in key:
        has_key = has_key | F.col(k).isNotNull()
    skip = F.lit(False) if ignored is None else F.coalesce(ignored, F.lit(False))
    marked = df.withColumn("__skip", skip)
    groups = [F.col(k) for k in key] + [F.when(~has_key, F.col(seq))]
    latest = latest_per_key(marked, groups, [F.col("__skip").asc(), F.col(seq).desc()])
    return latest.filter(~F.col("__skip") & ~F.col(deleted)).drop("__skip")


def comparable(c: Column, dtype: T.DataType) -> Column:
    """A form of ``c`` that supports equality and ordering: maps become their
    entries sorted by key (Spark cannot compare maps directly)."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def arrival_segments(df: DataFrame, seq: str, segments: int | None = None) -> Column:
    """Arrival-order segment number of each row: the ``seq`` range of ``df`` cut
    into ``segments`` equal parts (default: twice the shuffle partitions).  The
    range comes from a scalar subquery, so nothing passes through the driver."""
    if segments is None:
        segments = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = df.agg(
        F.greatest(F.lit(1), F.ceil((F.max(seq) - F.min(seq) + 1) / F.lit(segments)))).scalar()
    low = df.agg(F.min(seq)).scalar()
    return F.floor((F.col(seq) - low) / width).cast("bigint")


def with_previous(df: DataFrame, key: Sequence[str], seq: str, value_cols: Sequence[str],
                  segments: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``seq`` and ``value_cols`` (by ``seq`` within
    ``key``) as ``prev_<col>``; null for the first row of a key.

    Each key's history is cut into arrival-order segments; a segment is ordered
    on its own, and its first row takes the last row of the nearest earlier
    segment of the same key from a per-segment aggregate.  A hot key therefore
    spreads over many tasks instead of one.
    """
    seg = "__segment"
    cols = [seq, *value_cols]
    packed = F.struct(*[F.col(c) for c in cols])
    base = df.withColumn(seg, arrival_segments(df, seq, segments))
    within = base.withColumn(
        "__prev", F.lag(packed).over(Window.partitionBy(*key, seg).orderBy(F.col(seq))))
    last = (base.groupBy(*key, seg).agg(F.max_by(packed, F.col(seq)).alias("__last"))
            .withColumn("__carry", F.lag("__last").over(Window.partitionBy(*key).orderBy(seg)))
            .select(*key, seg, "__carry"))
    joined = within.join(last, [*key, seg], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in cols])


def running_max_before(df: DataFrame, seq: str, value: str, out: str,
                       segments: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows with a smaller ``seq`` (null
    for rows of the first arrival).

    A parallel prefix scan: rows are cut into arrival-order segments; the max of
    all earlier segments comes from a small per-segment aggregate and the max
    within a segment from a window over that segment alone.
    """
    seg = "__segment"
    base = df.withColumn(seg, arrival_segments(df, seq, segments))
    carried = (base.groupBy(seg).agg(F.max(value).alias("__seg_max"))
               .withColumn("__before", F.max("__seg_max").over(
                   Window.orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)))
               .select(seg, "__before"))
    w = Window.partitionBy(seg).orderBy(F.col(seq)).rangeBetween(Window.unboundedPreceding, -1)
    inside = base.withColumn("__inside", F.max(value).over(w))
    joined = inside.join(carried, seg, "left")
    return joined.withColumn(out, F.greatest("__before", "__inside")).drop(
        seg, "__before", "__inside")


def signed_changes(df: DataFrame, key: Sequence[str], seq: str, image_cols: Sequence[str],
                   segments: int | None = None) -> DataFrame:
    """Turn a keyed upsert log (one row per arrival) into a signed feed.

    The first version of a key gives ``sign = +1``.  A later version whose image
    differs from the previous one gives ``-1`` with the previous image and ``+1``
    with the new image, both at the new version's ``seq``; an identical version
    gives nothing.  Summing signs per image leaves the current rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    with_prev = with_previous(df, key, seq, image_cols, segments)
    prev_img = F.struct(*[F.col("prev_" + c).alias(c) for c in image_cols])
    new_img = F.struct(*[F.col(c) for c in image_cols])
    same = F.lit(True)
    for c in image_cols:
        same = same & comparable(F.col("prev_" + c), types[c]).eqNullSafe(
            comparable(F.col(c), types[c]))
    first = F.col("prev_" + seq).isNull()
    rows = F.when(first, F.array(F.struct(F.lit(1).alias("sign"), new_img.alias("img")))).otherwise(
        F.array(F.struct(F.lit(-1).alias("sign"), prev_img.alias("img")),
                F.struct(F.lit(1).alias("sign"), new_img.alias("img"))))
    exploded = with_prev.filter(first | ~same).select(*key, seq, F.explode(rows).alias("__c"))
    return exploded.select(*key, seq, F.col("__c.sign").alias("sign"),
                           *[F.col("__c.img")[c].alias(c) for c in image_cols])


def states_around(history: DataFrame, batch: int, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """The newest row of each key before ``batch`` (``sign`` -1) and with it (``sign`` 1).

    ``history`` holds versions with the ``batch`` that brought them; the largest
    ``order`` wins, null lowest.  Both states come from one aggregation, combined
    map-side, so a key with many versions ships two rows per task."""
    version = F.struct(*[F.col(c).alias(f"order_{c}") for c in order], *columns)
    newest = history.groupBy(*key).agg(F.max(F.when(F.col("batch") < batch, version)).alias("old"),
                                       F.max(version).alias("new"))
    states = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")),
                     F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    return newest.select(*key, F.explode(states).alias("state")).where("state.row is not null").select(
        *key, "state.sign", *[F.col("state.row")[c].alias(c) for c in columns])


def net_changes(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Signed rows without those that stand in both states (null equals null)."""
    return states.groupBy(*columns).agg(F.sum("sign").cast("int").alias("sign")).where("sign != 0")
