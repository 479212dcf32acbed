from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import streaming
from tallyhouse.plans.bars.stock import read_stock_levels
from tallyhouse.plans.credit.documents import read_accounts
from tallyhouse.sources.inputs import SCHEMAS, read_input
from tallyhouse.sources.outputs import Outputs
from tallyhouse.streaming.bars import (
    DailyUsageStream,
    HourlySalesStream,
    RunoutAlertStream,
)
from tallyhouse.streaming.credit import EnrichedAccountStream
from tallyhouse.streaming.trips import CleanTripStream, PickupWindowStream
from tests import tables
from tests.compare import assert_matches_reference, collect_rows
from tests.tables import (
    parse_datetime,
    make_report_json,
    till_row,
    trip,
    write_bar_inputs,
    write_inputs,
)

DAY = date(2023, 3, 1)


@pytest.fixture
def outputs(spark, out):
    return Outputs(spark, str(out))


@pytest.fixture
def catalog_and_stock(spark, tmp_path):
    data_dir = write_bar_inputs(tmp_path, [])
    return read_input(spark, data_dir, "drink_catalog"), read_stock_levels(
        spark, data_dir
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the source directory, restart the job, and return its current result."""
    source_dir = tmp_path / "inbox"
    batch_ids = count()
    source_dir.mkdir()

    def run_batch(job, table, *rows):
        write_inputs(source_dir / str(next(batch_ids)), **{table: rows})
        reader = spark.readStream.schema(SCHEMAS[table])
        writer = job.writer(reader.parquet(str(source_dir), recursiveFileLookup=True))
        writer = writer.trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / "offsets")).awaitTermination()
        return job.current()

    return run_batch


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streaming.stream_clean_trips, "current_trips"),
        (streaming.stream_daily_usage, "running_usage"),
        (streaming.stream_enriched_accounts, "account_standings"),
        (streaming.stream_hourly_sales, "hourly_sales"),
        (streaming.stream_pickup_windows, "pickup_windows"),
        (streaming.stream_runout_alerts, "runout_alerts"),
        (streaming.stream_runout_alerts, "running_usage"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, odd_inputs, out, stop_at, job, table
):
    stop_at(table)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, odd_inputs, str(out))
    assert_matches_reference(job(spark, odd_inputs, str(out)), job.__name__, odd_inputs)


def test_repeated_replay_processes_only_new_rows(spark, tmp_path, out):
    for num_trips in (2, 3, 3):
        data_dir = write_inputs(tmp_path, cab_trips=map(trip, range(num_trips)))
        windows_df = streaming.stream_pickup_windows(spark, data_dir, str(out))
        assert collect_rows(windows_df, "trip_count") == [(num_trips,)] * 4


def test_sale_deduplication_keeps_earliest_version(outputs, catalog_and_stock, deliver):
    job = DailyUsageStream(outputs, *catalog_and_stock)

    def run_and_collect_counts(*rows):
        return collect_rows(
            deliver(job, "till_rows", *rows), "glass_name", "glass_count"
        )

    assert run_and_collect_counts(till_row(0), till_row(0)) == [("flute", 1)]
    assert run_and_collect_counts(till_row(0, "mule", received="2023-09-01")) == [
        ("flute", 1)
    ]
    assert run_and_collect_counts(till_row(0, "mule", received="2023-03-01")) == [
        ("copper mug", 1)
    ]


def test_duplicate_sale_lookup_scans_only_matching_file(
    spark, outputs, catalog_and_stock, deliver
):
    job = DailyUsageStream(outputs, *catalog_and_stock)
    deliver(job, "till_rows", till_row(0), till_row(9000))
    deliver(job, "till_rows", till_row(5000), till_row(0, bar_id=2))
    candidates_df = job.counted.near(
        tables.make_df(spark, SCHEMAS["till_rows"], [till_row(5001)]), before=2
    )
    assert collect_rows(candidates_df, "bar_id", "source_row") == [(1, 5000)]
    assert len(candidates_df.inputFiles()) == 1


def test_alert_is_raised_once_when_usage_exceeds_stock(
    outputs, catalog_and_stock, deliver
):
    job = RunoutAlertStream(outputs, *catalog_and_stock)

    def run_and_collect_alerts(received, *source_rows):
        rows = [till_row(source_row, received=received) for source_row in source_rows]
        return collect_rows(
            deliver(job, "till_rows", *rows), "sale_date", "source_row", "stock"
        )

    assert run_and_collect_alerts("2023-03-02", 0, 1) == []
    assert run_and_collect_alerts("2023-03-20", 8, 7) == [(DAY, 7, 2)]
    assert run_and_collect_alerts("2023-03-21", 2, 3, 4) == [(DAY, 7, 2)]


def test_sale_lateness_depends_only_on_its_own_timestamps(outputs, deliver):
    job = HourlySalesStream(outputs)
    deliver(job, "till_rows", till_row(0), till_row(1, sold="2031-01-01 00:00:00"))
    on_time_rows = [
        till_row(2, drink, received="2023-03-04 20:00") for drink in ("Fizz", "Mead")
    ]
    late_row = till_row(3, received="2023-03-04 20:00:00.001")
    hourly_df = deliver(job, "till_rows", *on_time_rows, late_row)
    assert collect_rows(hourly_df) == [
        (1, parse_datetime("2023-03-01 20:00"), 3, 2),
        (1, parse_datetime("2031-01-01"), 1, 1),
    ]
    assert collect_rows(job.late.read(), "source_row") == [(3,)]


def test_out_of_order_report_does_not_overwrite_newer_report(
    spark, tmp_path, outputs, deliver
):
    accounts = tables.account_docs(tables.make_account_json(11, {"id": 1}))
    data_dir = write_inputs(tmp_path, account_docs=accounts)
    job = EnrichedAccountStream(outputs, read_accounts(spark, data_dir))
    # The third report is intentionally truncated JSON.
    first, older, truncated, newer = tables.report_docs(
        make_report_json(1, "2023-02-01 00:00:00", 500),
        make_report_json(1, "2023-01-01 00:00:00", 400),
        '{"account-id": 1',
        make_report_json(1, "2023-03-01 00:00:00"),
    )
    assert collect_rows(deliver(job, "report_docs", first), "account_id", "score") == [
        (11, 500)
    ]
    assert collect_rows(deliver(job, "report_docs", older, truncated), "score") == [
        (500,)
    ]
    assert collect_rows(deliver(job, "report_docs", newer), "score") == [(None,)]
    assert collect_rows(job.quarantine.read()) == [truncated]


def test_later_duplicates_retract_and_restore_trip(outputs, deliver):
    job = CleanTripStream(outputs)

    def run_and_collect_trips(row_no, **overrides):
        duplicate = trip(row_no, pickup_longitude=-73.95, **overrides)
        return collect_rows(
            deliver(job, "cab_trips", duplicate), "row_no", "copy_count"
        )

    assert run_and_collect_trips(1) == [(1, 1)]
    assert run_and_collect_trips(2, vendor_id=None) == [(1, 1)]
    assert run_and_collect_trips(3, passenger_count=7) == []
    assert run_and_collect_trips(4) == [(4, 3)]


def test_pickup_arriving_months_late_is_counted(outputs, deliver):
    job = PickupWindowStream(outputs)
    deliver(job, "cab_trips", trip(1), trip(2, pickup_datetime="2023-06-01 00:00:00"))
    windows_df = deliver(job, "cab_trips", trip(3, pickup_latitude=None))
    window_starts = [
        parse_datetime(f"2023-01-02 {time}")
        for time in ("08:15", "08:30", "08:45", "09:00")
    ]
    assert collect_rows(windows_df)[:4] == [(start, 1, 2, 1) for start in window_starts]
