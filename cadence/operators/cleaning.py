"""Row-level cleaning of the three raw feeds: projection, presence and
non-blank checks, change-data-capture unwrapping and payload shredding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.json import (int_of, is_scalar, number_text, parse_json, probed, scalar_of,
                                    with_probes)
from cadence.functions.time import parse_timestamp

# Attribute names every clean lead carries, in map order.
LEAD_ATTRIBUTES = ("company", "job_title", "industry", "region")
# Scalar lead fields read from the change images.
LEAD_SCALARS = ("m_id", "email", "first_name", "last_name", "lead_score", "status", "created_at")
# Top-level fields of a program payload.
PROGRAM_FIELDS = ("program_id", "name", "channel", "status", "workspace")


def all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``; empty strings pass."""
    return df.filter(all_present(cols))


def non_blank(c: Column) -> Column:
    """True when ``c`` holds anything but white space."""
    return F.coalesce(c.rlike(r"\S"), F.lit(False))


def require_non_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose value is null, empty or all white space in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & non_blank(F.col(c))
    return df.filter(cond)


def exclude_status(df: DataFrame, value: str = "Draft", col: str = "status") -> DataFrame:
    """Case-sensitive, untrimmed inequality filter; a null status is dropped too."""
    return df.filter(F.col(col) != F.lit(value))


def project_activities(df: DataFrame) -> DataFrame:
    """Raw activity columns in clean-table form: ``timestamp`` becomes ``activity_ts``."""
    return df.select("activity_id", "lead_id", "activity_type", "primary_attribute_value",
                     F.col("timestamp").alias("activity_ts"), "metadata", "_seq")


def valid_activity() -> Column:
    """An activity version is usable when its type and asset are present."""
    return all_present(["activity_type", "primary_attribute_value"])


def program_ref(metadata: str = "metadata") -> Column:
    """Integer program id referenced by an activity's ``metadata['program_id']``."""
    from cadence.functions.numbers import parse_int_text
    return parse_int_text(F.col(metadata)["program_id"])


def unwrap_cdc(df: DataFrame) -> DataFrame:
    """Change envelopes (``before``/``after`` JSON images) to typed lead versions.

    Each scalar comes from ``after``, else ``before``, else its default; a field
    is absent when its image is null or unreadable, or the field is missing, JSON
    null, an object or an array.  ``m_id`` and ``lead_score`` accept numbers or
    integer text; anything else reads as null and makes the version invalid.
    ``attributes`` always holds the four known names, read from ``after`` when it
    is non-null (even if unreadable) and otherwise from ``before``.  The envelope
    ``op`` is carried along but does not change the fields.
    """
    # The before image is parsed only for rows whose after image lacks a
    # scalar field (deletes, partial updates): most changes carry a full image.
    after = df.select("*", parse_json("after").alias("__a"))
    after = with_probes(after, {f"__a_{f}": (F.col("__a"), f"$.{f}") for f in LEAD_SCALARS})
    complete = F.lit(True)
    for f in LEAD_SCALARS:
        complete = complete & is_scalar(probed(f"__a_{f}"))
    both = after.withColumn("__b", F.when(~complete, parse_json("before")))
    image = F.when(F.col("after").isNotNull(), F.col("__a")).otherwise(F.col("__b"))
    probes = {f"__b_{f}": (F.col("__b"), f"$.{f}") for f in LEAD_SCALARS}
    for attr in LEAD_ATTRIBUTES:
        probes[f"__i_{attr}"] = (image, f"$.attributes.{attr}")
    frame = with_probes(both, probes)

    def pick(f: str, reader, default: Column) -> Column:
        pa, pb = probed(f"__a_{f}"), probed(f"__b_{f}")
        return F.when(is_scalar(pa), reader(pa)).when(is_scalar(pb), reader(pb)).otherwise(default)

    fields = {
        "m_id": pick("m_id", lambda p: int_of(p, type_name="bigint"), F.lit(0).cast("bigint")),
        "email": pick("email", scalar_of, F.lit("")),
        "first_name": pick("first_name", scalar_of, F.lit("")),
        "last_name": pick("last_name", scalar_of, F.lit("")),
        "lead_score": pick("lead_score", lambda p: int_of(p, type_name="int"),
                           F.lit(0).cast("int")),
        "status": pick("status", scalar_of, F.lit("")),
    }
    attrs = []
    for attr in LEAD_ATTRIBUTES:
        attrs += [F.lit(attr), F.coalesce(scalar_of(probed(f"__i_{attr}")), F.lit(""))]
    fields["attributes"] = F.create_map(*attrs)
    fields["created_at"] = parse_timestamp(pick("created_at", scalar_of,
                                                F.lit(None).cast("string")))
    return frame.select("_seq", *[c.alias(n) for n, c in fields.items()],
                         "op", "source_ts_ms")


def lead_checks() -> dict[str, Column]:
    """Validation rules for a lead version, each true when the rule fails."""
    return {
        "bad_email": ~F.coalesce(F.col("email").contains("@"), F.lit(False)),
        "bad_score": ~F.coalesce(F.col("lead_score").between(0, 100), F.lit(False)),
        "blank_status": ~non_blank(F.col("status")),
    }


def valid_lead() -> Column:
    """Email holds ``@``, score is 0-100, status is not blank and the id is an integer."""
    checks = lead_checks()
    return (F.col("m_id").isNotNull() & ~checks["bad_email"] & ~checks["bad_score"]
            & ~checks["blank_status"])


def shred_payload(df: DataFrame, col: str = "payload",
                  fields: Sequence[str] = PROGRAM_FIELDS) -> DataFrame:
    """Schemaless JSON to one text column per top-level scalar field, plus
    ``parsed`` (the payload is valid JSON) and the integer ``program_key``."""
    parsed = df.select("*", parse_json(col).alias("__v"))
    frame = with_probes(parsed, {f"__p_{f}": (F.col("__v"), f"$.{f}") for f in fields})
    keep = [c for c in df.columns if c not in fields and c != col]
    return frame.select(
        *keep, *[F.coalesce(number_text(F.col(col), f, probed(f"__p_{f}")), scalar_of(probed(f"__p_{f}"))).alias(f) for f in fields],
        F.col("__v").isNotNull().alias("parsed"),
        int_of(probed("__p_program_id")).alias("program_key"))


def program_rejection() -> Column:
    """First rule a shredded program version fails, or null when it is usable."""
    return (F.when(F.col("payload_null"), F.lit("null_payload"))
            .when(~F.col("parsed"), F.lit("unreadable"))
            .when(F.col("program_key").isNull(), F.lit("no_id"))
            .when(~non_blank(F.col("name")), F.lit("blank_name"))
            .when(~non_blank(F.col("channel")), F.lit("blank_channel"))
            .when(~non_blank(F.col("status")), F.lit("blank_status"))
            .when(F.col("status") == "Draft", F.lit("draft")))
