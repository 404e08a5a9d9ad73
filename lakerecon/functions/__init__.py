"""Column expressions shared by the operators: exact numbers, severities, file timestamps."""

from lakerecon.functions.columns import (
    DEC,
    VALID_FLAGS,
    change_file_time,
    change_file_timestamp,
    count_severity,
    exact_number,
    is_flag,
    is_valid_flag,
    sum_severity,
    zero_if_null,
)

__all__ = [
    "DEC",
    "VALID_FLAGS",
    "change_file_time",
    "change_file_timestamp",
    "count_severity",
    "exact_number",
    "is_flag",
    "is_valid_flag",
    "sum_severity",
    "zero_if_null",
]
