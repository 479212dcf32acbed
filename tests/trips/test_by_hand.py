"""Check the trip reports on small edge-case inputs against hand-computed results."""

import math
from functools import partial

import pytest

from tallyhouse.operators import components, proximity
from tallyhouse.plans import trips
from tallyhouse.plans.trips import places
from tests.compare import JobCase, collect_rows, run_checks_concurrently
from tests.tables import parse_datetime, trip, write_inputs

KM_PER_TENTH_DEGREE = 6371 * math.radians(0.1)


def make_trip_inputs(*rows):
    return {"cab_trips": rows}


def make_inputs_with_durations(*durations):
    return make_trip_inputs(
        *(
            trip(row_no, trip_duration=seconds)
            for row_no, seconds in enumerate(durations, start=1)
        )
    )


def make_duplicate_trip(original_row_no, row_no, **overrides):
    return trip(
        row_no,
        **{
            "id": f"id{original_row_no}",
            "pickup_longitude": trip(original_row_no)[6],
            **overrides,
        },
    )


def make_trip_at_hour(row_no, hour, **overrides):
    return trip(row_no, pickup_datetime=f"2023-01-02 {hour:02}:00:00", **overrides)


CORNER_TO_CORNER = {
    "pickup_longitude": -74.025,
    "pickup_latitude": 40.7,
    "dropoff_longitude": -73.92,
    "dropoff_latitude": 40.82,
}
GRID_SPANNING_INPUTS = make_trip_inputs(
    make_trip_at_hour(1, 3, **CORNER_TO_CORNER),
    make_trip_at_hour(2, 4, **CORNER_TO_CORNER | {"dropoff_latitude": 41}),
)
DUPLICATE_TRIPS = make_trip_inputs(
    trip(1),
    make_duplicate_trip(1, 2),
    make_duplicate_trip(1, 3, id="x", vendor_id=2),
    trip(4, pickup_datetime=None),
)

CASES = {
    trips.describe_trip_duration: JobCase(
        make_inputs_with_durations(1, 2, 176461),
        [
            ("25%", 1.5, "1.500000", None),
            ("max", 176461.0, "176461.000000", "2 days, 1:01:01"),
        ],
        where="statistic IN ('25%', 'max')",
    ),
    trips.trip_duration_outliers: JobCase(
        # Q1 is 100 and Q3 is 200, so a 350-second trip is exactly on the upper IQR fence.
        make_inputs_with_durations(-51, 100, 100, 150, 150, 150, 200, 350, 351),
        [(1, 9, -51, -50.0, 350.0), (9, 9, 351, -50.0, 350.0)],
    ),
    trips.trip_histograms: JobCase(
        make_inputs_with_durations(0, 10, 480),
        [
            ("hour", 12, 3),
            *(("trip_duration", bin_no, 1) for bin_no in (0, 1, 47)),
            ("weekday", 3, 3),
        ],
        "measure bin_no trip_count",
        where="trip_count > 0",
    ),
    trips.trip_flow_matrix: JobCase(
        make_inputs_with_durations(100, 201), [(-7400, 4075, -7397, 4076, 2, 150.5)]
    ),
    trips.trip_filter_funnel: JobCase(
        make_trip_inputs(
            trip(1),
            make_duplicate_trip(1, 2, passenger_count=7),
            trip(3, dropoff_latitude=math.nan),
            trip(4, trip_duration=172800),
            trip(5, pickup_latitude=40.921),
            trip(6, pickup_longitude=-73.679),
            trip(7, dropoff_datetime="later"),
            trip(8, passenger_count=6, trip_duration=172799, pickup_latitude=40.92),
        ),
        [(stage, 8 - stage, min(stage, 1)) for stage in range(8)],
        "stage_no rows_left rows_removed",
    ),
    trips.hour_band_counts: JobCase(
        GRID_SPANNING_INPUTS,
        [(0, "0 until 4", 1, 1), (4, "4 until 8", 0, 1), (8, "8 until 12", 0, 0)],
        where="band_start < 12",
    ),
    trips.trip_density_grid: JobCase(
        GRID_SPANNING_INPUTS, [(0, 0, 2, 0), (198, 198, 0, 1)]
    ),
    trips.band_density_grid: JobCase(
        GRID_SPANNING_INPUTS, [(0, 0, 0, 1, 0), (0, 198, 198, 0, 1), (4, 0, 0, 1, 0)]
    ),
    trips.trip_speed_by_hour: JobCase(
        make_trip_inputs(
            trip(
                0, dropoff_longitude=-74.0, dropoff_latitude=40.85, trip_duration=1800
            ),
            trip(1, trip_duration=0),
        ),
        [
            (
                0,
                9,
                1,
                KM_PER_TENTH_DEGREE,
                2 * KM_PER_TENTH_DEGREE,
                2 * KM_PER_TENTH_DEGREE,
            )
        ],
    ),
    trips.trips_in_progress: JobCase(
        make_trip_inputs(
            trip(1, passenger_count=0),
            trip(2, dropoff_datetime="2023-01-02 09:30:00"),
            trip(3, dropoff_datetime="2023-01-02 09:00:00"),
        ),
        [
            (parse_datetime("2023-01-02 09:00"), 2, 3),
            (parse_datetime("2023-01-02 09:15"), 1, 2),
        ],
    ),
    trips.duplicate_trip_rows: JobCase(
        DUPLICATE_TRIPS, [(1, "id1", 2, 1), (2, "id1", 2, 1)]
    ),
    trips.duplicate_trips_by_key: JobCase(
        DUPLICATE_TRIPS,
        [(1, 3, 3, 0), (2, 3, 3, 1), (3, 3, 3, 2)],
        "row_no group_size last_row_no position",
    ),
    trips.vendor_trip_counts: JobCase(DUPLICATE_TRIPS, [(1, 3, 0, 2), (2, 1, 1, 1)]),
    trips.profile_trips: JobCase(
        DUPLICATE_TRIPS,
        [("id", 2, "string", 4, 0, 3), ("pickup_datetime", 4, "string", 4, 1, 1)],
        where="position IN (2, 4)",
    ),
    trips.sort_trips_by_pickup: JobCase(
        make_trip_inputs(
            trip(1, pickup_datetime=None),
            trip(2, pickup_datetime="junk"),
            trip(4),
            trip(3),
        ),
        [(1, 3), (2, 2), (3, 0), (4, 1)],
        "row_no position",
    ),
    trips.preview_trips: JobCase(
        make_trip_inputs(*map(trip, range(9, 0, -1))), [*zip(range(1, 6))], "row_no"
    ),
    trips.infer_trip_file_types: JobCase(
        {
            "trip_lines": [
                (1, line_no, line)
                for line_no, line in enumerate(
                    ["a,b,c,d", "-1,1,1,", ",1e3,1.,", "x,x"], start=1
                )
            ]
        },
        [
            (1, 1, "a", 2, 1, "bigint"),
            (1, 2, "b", 2, 0, "double"),
            (1, 3, "c", 2, 0, "string"),
            (1, 4, "d", 2, 2, "string"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cases")

    def check(job):
        CASES[job].check(
            job(spark, write_inputs(root / job.__name__, **CASES[job].tables))
        )

    return run_checks_concurrently(check, CASES)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(outcomes, job):
    outcomes[job].result()


@pytest.fixture
def distributed_components(monkeypatch):
    """Force connected components to run distributed passes until no edges remain."""
    for module in (places, proximity):
        fully_distributed = partial(components.connected_components, max_task_edges=0)
        monkeypatch.setattr(module, "connected_components", fully_distributed)


def test_diagonally_adjacent_dense_cells_form_one_zone(
    spark, tmp_path, distributed_components
):
    dense_cells = [(0, 0), (1, 1), (2, 2), (3, 1), (9, 9)]
    cells = [*dense_cells * 4, *((50, iy) for iy in range(10))]
    rows = [
        trip(
            row_no,
            pickup_datetime=f"2023-01-02 09:00:{row_no:02}",
            pickup_longitude=-74.025 + 0.105 * (ix + 0.5) / 199,
            pickup_latitude=40.7 + 0.12 * (iy + 0.5) / 199,
        )
        for row_no, (ix, iy) in enumerate(cells)
    ]
    zones_df = trips.dense_pickup_zones(spark, write_inputs(tmp_path, cab_trips=rows))
    assert collect_rows(zones_df) == [
        *((*cell, 4, 0, 16) for cell in dense_cells[:4]),
        (9, 9, 4, 1800, 4),
    ]


def test_resent_trips_with_clock_drift_are_grouped_transitively(
    spark, tmp_path, distributed_components
):
    offsets = ["00:00", "00:30", "01:00", "01:30", "02:01", "02:31"]
    rows = [
        trip(
            row_no,
            pickup_datetime=f"2023-01-02 09:{offset}",
            dropoff_datetime=f"2023-01-02 10:{offset}",
        )
        for row_no, offset in enumerate(offsets)
    ]
    groups_df = trips.resent_trip_groups(spark, write_inputs(tmp_path, cab_trips=rows))
    assert collect_rows(groups_df, "row_no", "group_size") == list(
        enumerate([4, 4, 4, 4, 2, 2])
    )
