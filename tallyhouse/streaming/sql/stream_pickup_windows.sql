WITH pickups AS (
    SELECT vendor_id, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup,
        pickup_latitude BETWEEN 40.49 AND 40.92 AND pickup_longitude BETWEEN -74.27 AND -73.68
            AS is_inside,
        unnest([0, 15, 30, 45]) AS minutes_back
    FROM cab_trips
    WHERE vendor_id IS NOT NULL AND strftime(pickup, '%Y-%m-%d %H:%M:%S') = pickup_datetime
)
SELECT time_bucket(INTERVAL 15 MINUTES, pickup) - to_minutes(minutes_back) AS window_start,
    vendor_id, count(*) AS trip_count, count(*) FILTER (is_inside IS NOT TRUE) AS outside_count
FROM pickups
GROUP BY ALL
