"""Column expressions used across the jobs. All are built-in Spark expressions."""

from tarmac.functions.clock import (
    hhmm_ceil_hour,
    hhmm_round_hour,
    hour_of_day,
    parse_timestamp,
)
from tarmac.functions.names import camel_case, camel_case_names
from tarmac.functions.numeric import as_number, as_strict_number, equals_number, label_codes

__all__ = [
    "as_number",
    "as_strict_number",
    "camel_case",
    "camel_case_names",
    "equals_number",
    "hhmm_ceil_hour",
    "hhmm_round_hour",
    "hour_of_day",
    "label_codes",
    "parse_timestamp",
]
