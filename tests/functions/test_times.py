from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tests.tables import parse_datetime

FORMATS = {
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "yyyy-MM-ddTHH:mm:ss": "%Y-%m-%dT%H:%M:%S",
    "yyyy/MM/dd HH:mm:ss": "%Y/%m/%d %H:%M:%S",
    "MM-dd-yyyy HH:mm": "%m-%d-%Y %H:%M",
    "dd.MM.yyyy": "%d.%m.%Y",
}
# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIME = parse_datetime("2023-03-12 02:30:15")


def read_strictly(text):
    for fmt in FORMATS.values():
        try:
            parsed = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt.replace("%Y", f"{parsed.year:04}")) == text:
            return parsed
    return None


def test_parse_timestamp_matches_strict_strptime_on_single_character_edits(apply):
    timestamps = [
        DST_GAP_TIME,
        parse_datetime("2024-02-29 23:59:59"),
        parse_datetime("2000-12-31 20:00:00"),
    ]
    originals = [ts.strftime(fmt) for ts in timestamps for fmt in FORMATS.values()]
    mutated = [
        text[:index] + typo + text[index + num_replaced :]
        for text in originals
        for index in range(len(text) + 1)
        for typo in [*"0123469 +-.:/TZ\t\né٣", ""]
        for num_replaced in (0, 1)
    ]
    parsed = apply(
        lambda _: times.parse_timestamp("value", list(FORMATS)), [*mutated, None]
    )
    assert parsed == [*map(read_strictly, mutated), None]


@pytest.mark.parametrize(
    ("wrap_days", "expected"), [(False, [90_000, -60, 0]), (True, [3600, 86_340, 0])]
)
def test_elapsed_seconds_uses_wall_clock_time(apply, wrap_days, expected):
    start = F.expr("timestamp_ntz '2023-03-12 01:00:00'")
    ends = [
        parse_datetime("2023-03-13 02:00"),
        parse_datetime("2023-03-12 00:59"),
        parse_datetime("2023-03-12 01:00"),
    ]
    seconds = apply(
        lambda end: times.elapsed_seconds(start, end, wrap_days), ends, "timestamp_ntz"
    )
    assert seconds == expected


def test_floor_time_uses_wall_clock_time(apply):
    timestamps = [DST_GAP_TIME, parse_datetime("1969-12-31 23:59:59")]
    floored = apply(
        lambda ts: times.floor_time(ts, times.HOUR), timestamps, "timestamp_ntz"
    )
    assert floored == [
        parse_datetime("2023-03-12 02:00"),
        parse_datetime("1969-12-31 23:00"),
    ]


def test_weeks_start_on_monday_and_months_on_the_first(apply):
    timestamps = [parse_datetime("2023-03-12 23:59:59"), parse_datetime("2023-03-13")]
    week_starts = apply(times.week_start, timestamps, "timestamp_ntz")
    assert week_starts == [date(2023, 3, 6), date(2023, 3, 13)]
    assert (
        apply(times.month_start, timestamps, "timestamp_ntz") == [date(2023, 3, 1)] * 2
    )


def test_from_epoch_millis_returns_utc_timestamps(apply):
    parsed = apply(times.from_epoch_millis, [1678588215123, -1, 10**17, None], "bigint")
    assert parsed == [
        parse_datetime("2023-03-12 02:30:15.123"),
        parse_datetime("1969-12-31 23:59:59.999"),
        None,
        None,
    ]


def test_format_duration_matches_timedelta_str(apply):
    durations = [0, 59, 3600, 86_399, 86_400, 176_461, 10**10]
    formatted = apply(times.format_duration, [*durations, -1, None], "bigint")
    assert formatted == [
        *(str(timedelta(seconds=duration)) for duration in durations),
        None,
        None,
    ]
