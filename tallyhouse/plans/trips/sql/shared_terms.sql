complete_trips AS (
    SELECT * FROM cab_trips
    WHERE COLUMNS(*) IS NOT NULL
        AND NOT (isnan(pickup_longitude) OR isnan(pickup_latitude))
        AND NOT (isnan(dropoff_longitude) OR isnan(dropoff_latitude))
),
latest_trips AS (
    SELECT *,
        count(*) OVER same_pickup AS copy_count,
        try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup,
        try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff,
        CASE
            WHEN passenger_count > 6 THEN 0
            WHEN trip_duration >= 172800 THEN 1
            WHEN pickup_latitude NOT BETWEEN 40.49 AND 40.92 THEN 2
            WHEN pickup_longitude NOT BETWEEN -74.27 AND -73.68 THEN 3
            WHEN strftime(pickup, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM pickup_datetime THEN 4
            WHEN strftime(dropoff, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM dropoff_datetime THEN 4
            ELSE 5
        END AS rules_passed
    FROM complete_trips
    WINDOW same_pickup AS (PARTITION BY pickup_datetime, pickup_longitude, pickup_latitude)
    QUALIFY row_no = max(row_no) OVER same_pickup
),
trips AS (
    SELECT * REPLACE (if(passenger_count = 0, 1, passenger_count) AS passenger_count),
        (isodow(pickup) - 1)::INT AS weekday, hour(pickup)::INT AS hour_of_day
    FROM latest_trips
    WHERE rules_passed = 5
),
grid_points AS (
    SELECT *,
        least(floor((x + 74.025) / 0.105 * 199), 198)::INT AS ix,
        least(floor((y - 40.7) / 0.12 * 199), 198)::INT AS iy
    FROM (
        SELECT hour_of_day, pickup_longitude AS x, pickup_latitude AS y, true AS is_pickup
        FROM trips
        UNION ALL SELECT hour_of_day, dropoff_longitude, dropoff_latitude, false FROM trips
    )
    WHERE x BETWEEN -74.025 AND -73.92 AND y BETWEEN 40.7 AND 40.82
),
grid_cells AS (
    SELECT ix, iy,
        count(*) FILTER (is_pickup) AS pickup_count,
        count(*) FILTER (NOT is_pickup) AS dropoff_count
    FROM grid_points
    GROUP BY ALL
),
histograms AS (
    WITH measured(measure, bins, value) AS (
        SELECT 'weekday', 7, weekday FROM trips
        UNION ALL SELECT 'hour', 24, hour_of_day FROM trips
        UNION ALL SELECT 'trip_duration', 48, trip_duration FROM trips
    ),
    all_bins AS (
        SELECT measure, bins, unnest(range(bins))::INT AS bin_no,
            min(value) - if(min(value) = max(value), 0.5, 0) AS low,
            greatest(max(value) - min(value), 1) AS span
        FROM measured
        GROUP BY measure, bins
    )
    SELECT all_bins.measure, bin_no,
        low + bin_no * span / all_bins.bins AS lower_edge,
        low + (bin_no + 1) * span / all_bins.bins AS upper_edge,
        count(value) AS trip_count
    FROM all_bins
    LEFT JOIN measured ON measured.measure = all_bins.measure
        AND (value - low) * measured.bins >= bin_no * span
        AND ((value - low) * measured.bins < (bin_no + 1) * span OR bin_no = measured.bins - 1)
    GROUP BY ALL
),
hour_bands AS (
    SELECT band_start::INT AS band_start,
        format('{} until {}', band_start, band_start + 4) AS band_label,
        count(*) FILTER (hour_of_day > band_start) AS open_count,
        count(hour_of_day) AS closed_left_count
    FROM range(0, 24, 4) AS bands(band_start)
    LEFT JOIN trips ON hour_of_day >= band_start AND hour_of_day < band_start + 4
    GROUP BY ALL
)
