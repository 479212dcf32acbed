SELECT
    floor(pickup_longitude * 100)::BIGINT AS from_x, floor(pickup_latitude * 100)::BIGINT AS from_y,
    floor(dropoff_longitude * 100)::BIGINT AS to_x, floor(dropoff_latitude * 100)::BIGINT AS to_y,
    count(*) AS trip_count, quantile_cont(trip_duration, 0.5) AS median_duration
FROM trips
GROUP BY ALL
