"""Column expressions shared by every job: JSON text rules, safe casts, dates."""

from visitlake.functions.json import json_array, json_text, parse_json
from visitlake.functions.casts import (
    to_bool_rule,
    to_compact_date,
    to_int_rule,
    to_iso_date,
    null_placeholder,
)
from visitlake.functions.dates import (
    date_spine,
    epoch_hour_utc,
    utc_date,
    monday_of,
)

__all__ = [
    "json_array",
    "json_text",
    "parse_json",
    "to_bool_rule",
    "to_compact_date",
    "to_int_rule",
    "to_iso_date",
    "null_placeholder",
    "date_spine",
    "epoch_hour_utc",
    "utc_date",
    "monday_of",
]
