"""Per-entity derived fields: display names, intent flags, ROI and defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Activity types that signal buying intent.
HIGH_INTENT_TYPES = ("Fill Out Form", "Click Sales Email")


def display_name(first: Column, last: Column, email: Column) -> Column:
    """``first last`` when a first name exists (null and '' do not count), the
    first name alone when the last name is null, otherwise the email."""
    has_first = first.isNotNull() & (first != "")
    full = F.when(last.isNull(), first).otherwise(F.concat(first, F.lit(" "), last))
    return F.when(has_first, full).otherwise(email)


def high_intent(activity_type: Column, types: Sequence[str] = HIGH_INTENT_TYPES) -> Column:
    """Exact (case- and space-sensitive) membership; null types are false."""
    return F.coalesce(activity_type.isin(*types), F.lit(False))


def roi(revenue: Column, cost: Column) -> Column:
    """``(revenue - cost) / cost``, or 0.0 when cost is zero."""
    return F.when(cost == 0, F.lit(0.0)).otherwise(
        (revenue - cost).cast("double") / cost.cast("double"))


def fill_defaults(df: DataFrame, now: str, ts: str = "timestamp",
                  metadata: str = "metadata") -> DataFrame:
    """Missing time becomes ``now`` (UTC text), missing metadata an empty map."""
    empty = F.create_map().cast(df.schema[metadata].dataType)
    return df.withColumns({
        ts: F.coalesce(F.col(ts), F.lit(now).cast("timestamp")),
        metadata: F.coalesce(F.col(metadata), empty),
    })
