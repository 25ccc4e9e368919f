"""Scalar Column helpers: path parts, lenient commit times, time windows, row keys.

All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A commit time the merge can order by: date, space or T, time, up to six
# fraction digits, optionally the UTC offset +00:00.
COMMIT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def commit_time(text: Column | str) -> Column:
    """Parse a commit-time string leniently; anything else gives NULL.

    Out-of-range values such as month 00 fail the cast and are NULL too.
    """
    t = _col(text)
    normal = F.regexp_replace(F.regexp_replace(t, "T", " "), r"\+00:00$", "")
    return F.when(t.rlike(COMMIT_TIME_PATTERN), normal.try_cast("timestamp_ntz"))


def path_schema(path: Column | str) -> Column:
    """The schema folder of ``raw/<schema>/<table>/...``, NULL if absent."""
    return F.nullif(F.regexp_extract(_col(path), r"^raw/([^/]+)/", 1), F.lit(""))


def path_table(path: Column | str) -> Column:
    """The table folder of ``raw/<schema>/<table>/...``, NULL if absent."""
    return F.nullif(F.regexp_extract(_col(path), r"^raw/[^/]+/([^/]+)/", 1), F.lit(""))


def _offset_into_window(ts: Column, minutes: int) -> Column:
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("window length must divide a day")
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return F.make_dt_interval(
        F.lit(0), F.lit(0), minute_of_day % minutes, F.date_part(F.lit("SECOND"), ts)
    )


def window_start(ts: Column | str, minutes: int = 10) -> Column:
    """Start of the UTC window of ``minutes`` holding a TIMESTAMP_NTZ value.

    Unlike ``window()`` this keeps NULL times (as NULL) in batch queries and
    does no time-zone conversion.
    """
    t = _col(ts)
    return t - _offset_into_window(t, minutes)


def window_end(ts: Column | str, minutes: int = 10) -> Column:
    """End of the UTC window of ``minutes`` holding a TIMESTAMP_NTZ value."""
    return window_start(ts, minutes) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, independent of any time zone.

    ``lit(datetime)`` would go through the Python and session zones; a text
    literal cast to TIMESTAMP_NTZ does not.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    micros = F.unix_micros(_col(instant))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def row_key(cols: list[str]) -> Column:
    """Key columns as text joined by ``|``; NULL when any part is NULL."""
    joined = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return F.when(all_not_null(cols), joined)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(1_000_000.0)
