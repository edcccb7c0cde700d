"""Reading scalars out of JSON text.

Each JSON document is parsed once into a ``VARIANT`` (``try_parse_json``).  Each
field of interest is then *probed* once, giving a struct of its JSON text
(``raw``: ``'"abc"'``, ``'42'``, ``'{...}'``, ``'null'`` or SQL null when the
field is missing) and its string read (``text``).  Kind, scalar text and integer
value are cheap string expressions over that probe, which keeps generated code
small even when many fields are read.

A field is a *scalar* when it is a string, number or boolean; a missing field,
JSON null, an object or an array reads as null.  Unparseable text (truncated
documents and documents with other text after them) parses to null.  Of repeated names
the last counts, which the session setting in :mod:`cadence.session` allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.numbers import parse_int_text

# JSON text of a number whose value is an integer: "42", "-3", "400.0".
_INTEGRAL_NUMBER = r"^(-?[0-9]+)(\.0+)?$"

_END = "end of document"


def parse_json(c: Column | str) -> Column:
    """Parse JSON text into a variant; null for null or invalid text.

    The parser stops after the first document, so the text is read as the first of two
    list entries: whatever follows it breaks the list."""
    text = F.col(c) if isinstance(c, str) else c
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == _END, F.try_variant_get(listed, "$[0]", "variant"))


def json_field(v: Column, path: str) -> Column:
    """The sub-document at ``path`` (e.g. ``'$.attributes.company'``) as a variant."""
    return F.try_variant_get(v, path, "variant")


def probe(v: Column, path: str) -> Column:
    """Struct ``(raw, text)`` for the value at ``path`` of variant ``v``."""
    return F.struct(F.to_json(json_field(v, path)).alias("raw"),
                    F.try_variant_get(v, path, "string").alias("text"))


def with_probes(df: DataFrame, probes: dict[str, tuple[Column, str]]) -> DataFrame:
    """Add probe columns ``<name>__raw`` and ``<name>__text`` per entry
    ``name -> (variant, path)``; read them back with :func:`probed`.

    The two parts are separate top-level columns on purpose: the optimizer
    inlines field reads of a struct column into every consumer, which would
    repeat the JSON work once per use."""
    cols = []
    for name, (v, path) in probes.items():
        cols += [F.to_json(json_field(v, path)).alias(f"{name}__raw"),
                 F.try_variant_get(v, path, "string").alias(f"{name}__text")]
    return df.select("*", *cols)


def probed(name: str) -> Column:
    """The probe added by :func:`with_probes` under ``name``, as a struct."""
    return F.struct(F.col(f"{name}__raw").alias("raw"), F.col(f"{name}__text").alias("text"))



def kind_of(p: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array', 'null' (JSON null) or
    SQL null (missing) for a probe."""
    raw = p["raw"]
    first = F.substring(raw, 1, 1)
    return (F.when(first == '"', F.lit("string"))
            .when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(raw == "null", F.lit("null"))
            .when(raw.isin("true", "false"), F.lit("boolean"))
            .when(raw.isNotNull(), F.lit("number")))


def is_scalar(p: Column) -> Column:
    """True when the probed value is a string, number or boolean."""
    raw = p["raw"]
    first = F.substring(raw, 1, 1)
    return F.coalesce(~first.isin("{", "[") & (raw != "null"), F.lit(False))


def is_absent(p: Column) -> Column:
    """Missing or JSON null."""
    return p["raw"].isNull() | (p["raw"] == "null")


def scalar_of(p: Column) -> Column:
    """Scalar text: strings as they are, numbers and booleans as JSON text."""
    return F.when(is_scalar(p), p["text"])


def number_text(text: Column, name: str, p: Column) -> Column:
    """The probed number of field ``name`` as it stands in the document ``text``: parsing
    drops zeros, as in 1.50.  Null if the value is no number."""
    written = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == p["raw"].try_cast("double"))
    return F.when(p["raw"].rlike("^[-0-9]"), F.coalesce(F.try_element_at(same, F.lit(-1)), p["text"]))


def int_of(p: Column, accept_text: bool = True, type_name: str = "bigint") -> Column:
    """Integer value: a JSON number with an integer value, or (if
    ``accept_text``) a string holding integer text; null for anything else."""
    raw = p["raw"]
    first = F.substring(raw, 1, 1)
    value = raw.try_cast("double")          # numbers with an exponent, such as 1.75e12
    number = (F.when(raw.rlike(_INTEGRAL_NUMBER),
                     F.regexp_extract(raw, _INTEGRAL_NUMBER, 1).try_cast(type_name))
              .when(value % 1 == 0, value.try_cast(type_name)))
    result = F.when(first.rlike("[-0-9]"), number)
    if accept_text:
        result = result.when(first == '"', parse_int_text(p["text"], type_name))
    return result


def json_scalar(v: Column, path: str) -> Column:
    """One-off scalar read (see :func:`scalar_of`)."""
    return scalar_of(probe(v, path))


def json_int(v: Column, path: str, accept_text: bool = True, type_name: str = "bigint") -> Column:
    """One-off integer read (see :func:`int_of`)."""
    return int_of(probe(v, path), accept_text, type_name)


def json_kind(v: Column, path: str) -> Column:
    """One-off kind read (see :func:`kind_of`)."""
    return kind_of(probe(v, path))

