"""Jobs that clean cab trips and analyze demand and traffic."""

from tallyhouse.plans.trips.cleaning import (
    check_trip_duration,
    clean_trips,
    trip_filter_funnel,
    vendor_trip_counts,
)
from tallyhouse.plans.trips.demand import (
    band_density_grid,
    hour_band_counts,
    sample_trips_per_band,
    trip_density_grid,
    trip_histograms,
    trip_insights,
)
from tallyhouse.plans.trips.inspection import (
    describe_trip_duration,
    duplicate_trip_rows,
    duplicate_trips_by_key,
    preview_trips,
    profile_trips,
    sort_trips_by_pickup,
)
from tallyhouse.plans.trips.loads import infer_trip_file_types, ingest_trip_files
from tallyhouse.plans.trips.places import cluster_pickups, dense_pickup_zones
from tallyhouse.plans.trips.prediction import predict_trip_duration
from tallyhouse.plans.trips.resends import resent_trip_groups
from tallyhouse.plans.trips.traffic import (
    approx_duration_quantiles,
    trip_duration_outliers,
    trip_flow_matrix,
    trip_speed_by_hour,
    trips_in_progress,
)

__all__ = [
    "approx_duration_quantiles",
    "band_density_grid",
    "check_trip_duration",
    "clean_trips",
    "cluster_pickups",
    "dense_pickup_zones",
    "describe_trip_duration",
    "duplicate_trip_rows",
    "duplicate_trips_by_key",
    "hour_band_counts",
    "infer_trip_file_types",
    "ingest_trip_files",
    "predict_trip_duration",
    "preview_trips",
    "profile_trips",
    "resent_trip_groups",
    "sample_trips_per_band",
    "sort_trips_by_pickup",
    "trip_density_grid",
    "trip_duration_outliers",
    "trip_filter_funnel",
    "trip_flow_matrix",
    "trip_histograms",
    "trip_insights",
    "trip_speed_by_hour",
    "trips_in_progress",
    "vendor_trip_counts",
]
