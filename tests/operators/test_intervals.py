from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.intervals import concurrency_at_events, totals_at_ticks
from tests.compare import collect_rows
from tests.tables import parse_datetime, make_df


def timestamp_from_seconds(seconds):
    return parse_datetime("1970-01-01") + timedelta(seconds=seconds)


@pytest.mark.parametrize("hold", [1, 3600, 100_000])
def test_concurrency_counts_events_in_trailing_window(spark, hold):
    rng = Random(hold)
    events = [
        (
            rng.choice("aaab"),
            rng.randrange(-200, 200) * 1200 + rng.choice([-1, 0, 0, 1]),
        )
        for _ in range(600)
    ]
    df = make_df(
        spark,
        "key string, time timestamp_ntz",
        [(k, timestamp_from_seconds(s)) for k, s in events],
    )
    expected = [
        (
            key,
            timestamp_from_seconds(now),
            count,
            sum(k == key and now - hold < start <= now for k, start in events),
        )
        for (key, now), count in Counter(events).items()
    ]
    assert collect_rows(concurrency_at_events(df, ["key"], "time", hold)) == sorted(
        expected
    )


def test_totals_aggregate_intervals_active_at_each_tick(spark):
    rng, step = Random(0), 60
    starts = [rng.randrange(-4000, 4000) * 30 for _ in range(300)]
    durations = [-60, 0, 1, 30, 60, 61, 900] * 20 + [200_000]
    intervals = [
        (start, start + rng.choice(durations), rng.randint(-1, 6)) for start in starts
    ]
    counts, weights = Counter(), Counter()
    for start, end, weight in intervals:
        for tick in range(start + -start % step, end, step):
            counts[tick] += 1
            weights[tick] += weight

    rows = [
        (timestamp_from_seconds(start), timestamp_from_seconds(end), weight)
        for start, end, weight in intervals
    ]
    df = make_df(spark, "start timestamp_ntz, stop timestamp_ntz, weight bigint", rows)
    totals_df = totals_at_ticks(
        df, "start", "stop", step, count="open", total=F.col("weight")
    )
    assert collect_rows(totals_df) == [
        (timestamp_from_seconds(t), counts[t], weights[t]) for t in sorted(counts)
    ]
