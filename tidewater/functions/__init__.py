"""Column expressions shared by the operators."""

from tidewater.functions.columns import (
    all_not_null,
    commit_time,
    ntz_lit,
    path_schema,
    path_table,
    row_key,
    seconds_between,
    utc_wall_clock,
    window_end,
    window_start,
)

__all__ = [
    "all_not_null",
    "commit_time",
    "ntz_lit",
    "path_schema",
    "path_table",
    "row_key",
    "seconds_between",
    "utc_wall_clock",
    "window_end",
    "window_start",
]
