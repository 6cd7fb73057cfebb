"""Column-level functions: exact money, strict dates, JSON codec."""

from orderlens.functions.dates import day_window, utc_day_start
from orderlens.functions.json_codec import (
    decode_events,
    decode_typed_records,
    encode_events,
    parse_json_struct,
    without_bare_nan,
)
from orderlens.functions.money import exact_amount, exact_line, rounded_amount, rounded_mean

__all__ = [
    "day_window",
    "decode_events",
    "decode_typed_records",
    "encode_events",
    "exact_amount",
    "exact_line",
    "parse_json_struct",
    "rounded_amount",
    "rounded_mean",
    "utc_day_start",
    "without_bare_nan",
]
