import math

from tallyhouse.plans import trips
from tallyhouse.plans.trips.cleaning import TripLimits
from tests.compare import assert_matches_reference, collect_rows, read_parquet_rows
from tests.tables import trip, write_inputs

SHARED_PICKUP_COORDS = {"pickup_longitude": -73.95, "pickup_latitude": 40.8}

RAW_TRIPS = [
    trip(1, passenger_count=0, store_and_fwd_flag="Y"),
    trip(2, dropoff_latitude=math.nan),
    trip(3, **SHARED_PICKUP_COORDS),
    trip(4, **SHARED_PICKUP_COORDS, passenger_count=7),
    trip(5, trip_duration=172_800),
    trip(6, pickup_latitude=40.93),
    trip(7, pickup_longitude=-74.28),
    trip(8, dropoff_datetime="later"),
    trip(9, pickup_latitude=40.49, dropoff_longitude=0.0, trip_duration=599),
]
CSV_HEADER = (
    "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,"
    "pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration"
)


def test_cleaning_overwrites_output_and_reports_dropped_rows(spark, tmp_path, out):
    for rows in ([trip(99)], RAW_TRIPS):
        trips.clean_trips(spark, write_inputs(tmp_path, cab_trips=rows), str(out))
    encoded_columns = (
        "id",
        "passenger_count",
        "store_and_fwd_flag",
        "weekday",
        "hour_of_day",
    )
    assert read_parquet_rows(out / "clean_trips", *encoded_columns) == [
        (1, 1, 1, 0, 9),
        (9, 2, 0, 0, 9),
    ]
    funnel = read_parquet_rows(out / "cleaning_funnel", "stage_no", "rows_left")
    assert funnel == list(enumerate(range(9, 1, -1)))
    assert read_parquet_rows(
        out / "duration_mismatches", "row_no", "elapsed_seconds"
    ) == [(9, 600)]
    assert read_parquet_rows(out / "quarantined_trips") == [RAW_TRIPS[7]]


def test_cleaning_limits_are_configurable(spark, tmp_path):
    limits = TripLimits(max_passengers=8, duration_below=172_801)
    clean_df = trips.clean_trips(
        spark, write_inputs(tmp_path, cab_trips=RAW_TRIPS), limits=limits
    )
    assert collect_rows(clean_df, "row_no") == [(1,), (4,), (5,), (9,)]


def write_trip_files(data_dir):
    """Write two CSVs with opposite column orders. The second duplicates a trip from the first."""

    def format_csv(rows, column_step):
        records = [CSV_HEADER.upper().split(","), *(row[1:] for row in rows)]
        return "".join(
            ",".join(map(str, values[::column_step])) + "\n" for values in records
        )

    (data_dir / "trips").mkdir()
    (data_dir / "trips" / "a.csv").write_text(
        format_csv([trip(1), trip(2, **SHARED_PICKUP_COORDS)], 1) + "\nid3,cut\n"
    )
    (data_dir / "trips" / "b.csv").write_text(
        format_csv([trip(4, **SHARED_PICKUP_COORDS, passenger_count=5)], -1)
    )
    return str(data_dir)


def test_csv_files_are_cleaned_in_file_name_and_line_order(spark, tmp_path, out):
    clean_df = trips.clean_trips(spark, write_trip_files(tmp_path), str(out))
    assert collect_rows(clean_df, "id", "passenger_count") == [(1, 2), (4, 5)]
    assert read_parquet_rows(out / "quarantined_trip_lines") == [
        (1, 5, "id3,cut", "field_count")
    ]


def test_file_ingestion_is_idempotent(spark, tmp_path, out):
    data_dir = write_trip_files(tmp_path)
    for _ in range(2):
        ingested_df = trips.ingest_trip_files(spark, data_dir, str(out))
    assert collect_rows(ingested_df) == [
        (1, *trip(1)[1:]),
        (1, *trip(2, **SHARED_PICKUP_COORDS)[1:]),
        (2, *trip(4, **SHARED_PICKUP_COORDS, passenger_count=5)[1:]),
    ]
    assert read_parquet_rows(out / "quarantined_trip_lines", "line") == [("id3,cut",)]


def test_trip_insights_overwrites_all_plot_tables(spark, small_sample, tmp_path, out):
    band_start_trip = trip(
        2, pickup_datetime="2023-01-08 08:00:00", dropoff_longitude=0.0
    )
    for data_dir in (
        small_sample,
        write_inputs(tmp_path, cab_trips=[trip(1), band_start_trip]),
    ):
        trips.trip_insights(spark, data_dir, str(out))
    weekday_counts = read_parquet_rows(
        out / "weekday_histogram", "bin_no", "trip_count"
    )
    assert weekday_counts == list(enumerate([1, 0, 0, 0, 0, 0, 1]))
    assert len(read_parquet_rows(out / "hour_histogram")) == 24
    assert read_parquet_rows(out / "pickup_grid") == [(47, 82, 2)]
    assert read_parquet_rows(out / "dropoff_grid") == [(104, 99, 1)]
    assert read_parquet_rows(out / "band_samples", "row_no", "band_start") == [(1, 8)]


def test_downstream_jobs_can_read_stored_clean_trips(spark, odd_inputs, out):
    trips.clean_trips(spark, odd_inputs, str(out))
    for job in (trips.trip_insights, trips.resent_trip_groups):
        assert_matches_reference(job(spark, str(out)), job.__name__, odd_inputs)

    updated_data_dir = write_inputs(out, cab_trips=[trip(1, trip_duration=5)])
    assert collect_rows(
        trips.check_trip_duration(spark, updated_data_dir), "row_no"
    ) == [(1,)]
