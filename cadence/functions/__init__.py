"""Column expressions (Catalyst built-ins only) shared by batch and streaming jobs."""

from cadence.functions.json import (int_of, is_scalar, json_field, json_int, json_kind,
                                    json_scalar, kind_of, parse_json, probe, scalar_of,
                                    with_probes)
from cadence.functions.numbers import count_or_zero, parse_int_text
from cadence.functions.time import (epoch_millis, epoch_to_timestamp, iso_to_timestamp,
                                    parse_timestamp, utc_month, window_bounds)

__all__ = [
    "int_of", "is_scalar", "json_field", "json_int", "json_kind", "json_scalar", "kind_of",
    "parse_json", "probe", "scalar_of", "with_probes",
    "count_or_zero", "parse_int_text",
    "epoch_millis", "epoch_to_timestamp", "iso_to_timestamp", "parse_timestamp",
    "utc_month", "window_bounds",
]
