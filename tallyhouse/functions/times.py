"""Helpers for timezone-naive timestamps.

All inputs use local times without a time zone, so all values are ``timestamp_ntz``. Spark's
``try_to_timestamp``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone
and shift times that fall in a daylight-saving gap; these functions do not.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"

_DATETIME_FIELD_RE = re.compile("(yyyy|MM|dd|HH|mm|ss)")
# Epoch milliseconds from the start of year 1 to the end of year 9999, inclusive.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_timestamp(column: str, patterns: Sequence[str] = (ISO_PATTERN,)) -> Column:
    """Parse a string column with the first pattern whose layout matches; null if invalid.

    Patterns consist of yyyy, MM, dd, HH, mm, ss and ASCII separators. Missing time-of-day fields
    default to zero. Nearly every job parses a timestamp per row, so the bytes are rearranged into
    ISO order and cast, which is three times as fast as a regular expression.
    """
    expr = f"binary({column})"
    cases = (
        f"WHEN {_shape_check_sql(expr, fmt)} THEN {_to_iso_sql(expr, fmt)}"
        for fmt in patterns
    )
    return F.expr(f"try_cast(string(CASE {' '.join(cases)} END) AS timestamp_ntz)")


def _shape_check_sql(expr: str, pattern: str) -> str:
    """Build SQL that checks the length and separators of `expr`, and that its year is not 0."""
    separator_checks = [
        f"substr({expr}, {position}, 1) = {_binary_literal_sql(character)}"
        for position, character in enumerate(_zero_fill_pattern(pattern), start=1)
        if character != "0"
    ]
    year_check = (
        f"{_substr_sql(expr, pattern, 'yyyy')} <> {_binary_literal_sql('0000')}"
    )
    return " AND ".join(
        [f"length({expr}) = {len(pattern)}", *separator_checks, year_check]
    )


def _to_iso_sql(expr: str, pattern: str) -> str:
    """Build SQL that rewrites `expr` in ISO format, copying the longest possible substrings."""
    segments: list[str] = []
    for token in filter(None, _DATETIME_FIELD_RE.split(ISO_PATTERN)):
        if segments and segments[-1] + token in pattern:
            segments[-1] += token
        else:
            segments.append(token)
    # Append a fraction so the cast cannot interpret the last character as padding or a time zone.
    parts = [
        *(_substr_sql(expr, pattern, segment) for segment in segments),
        _binary_literal_sql(".0"),
    ]
    return f"concat({', '.join(parts)})"


def _substr_sql(expr: str, pattern: str, segment: str) -> str:
    if segment not in pattern:
        return _binary_literal_sql(_zero_fill_pattern(segment))
    return f"substr({expr}, {pattern.index(segment) + 1}, {len(segment)})"


def _zero_fill_pattern(pattern: str) -> str:
    return _DATETIME_FIELD_RE.sub(lambda match: "0" * len(match[0]), pattern)


def _binary_literal_sql(literal: str) -> str:
    return f"X'{literal.encode('ascii').hex()}'"


def _epoch() -> Column:
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'")


def elapsed_seconds(start: Column, end: Column, wrap_days: bool = False) -> Column:
    """Return the whole seconds from `start` to `end`, modulo one day if `wrap_days` is set."""
    seconds = (end - start).cast("long")
    return F.pmod(seconds, F.lit(DAY)) if wrap_days else seconds


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since 1970-01-01, without time zone conversion."""
    return elapsed_seconds(_epoch(), time)


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    return F.call_function("div", time - _epoch(), F.expr("interval '0.000001' second"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `epoch_seconds`."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a naive UTC timestamp; null outside the years 1 to 9999."""
    valid_millis = F.when(millis.between(*_EPOCH_MILLIS_RANGE), millis)
    return F.timestamp_add("MILLISECOND", valid_millis, _epoch())


def floor_time(time: Column, step_seconds: int) -> Column:
    """Round `time` down to a multiple of `step_seconds`, such as the start of the hour."""
    seconds = epoch_seconds(time)
    return from_epoch_seconds(seconds - F.pmod(seconds, F.lit(step_seconds)))


def week_start(time: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))


def month_start(time: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(time.cast("date"), "month")


def format_duration(seconds: Column) -> Column:
    """Spell seconds as ``0:00:59`` or ``2 days, 1:01:01``; null if negative."""
    remainder = seconds % DAY
    days = F.call_function("div", seconds, F.lit(DAY))
    hms = F.format_string(
        "%d:%02d:%02d",
        F.floor(remainder / HOUR),
        F.floor(remainder % HOUR / MINUTE),
        remainder % MINUTE,
    )
    prefix = F.when(days == 0, "").when(days == 1, "1 day, ")
    return F.when(
        seconds >= 0,
        F.concat(prefix.otherwise(F.format_string("%d days, ", days)), hms),
    )
