"""Structured Streaming jobs that incrementally update stored tables.

Each job is a class whose ``writer`` accepts a streaming DataFrame from any source. Spark retries a
micro-batch after a failure and the tables skip committed batches, giving exactly-once semantics.
The ``stream_*`` functions replay the tables in a data folder through these jobs.
"""

from tallyhouse.streaming.bars import (
    stream_daily_usage,
    stream_hourly_sales,
    stream_runout_alerts,
)
from tallyhouse.streaming.credit import stream_enriched_accounts
from tallyhouse.streaming.trips import stream_clean_trips, stream_pickup_windows

__all__ = [
    "stream_clean_trips",
    "stream_daily_usage",
    "stream_enriched_accounts",
    "stream_hourly_sales",
    "stream_pickup_windows",
    "stream_runout_alerts",
]
