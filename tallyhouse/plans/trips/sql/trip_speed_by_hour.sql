WITH measured AS (
    SELECT weekday, hour_of_day, trip_duration / 3600 AS hours, 2 * 6371 * asin(sqrt(
        pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)
    )) AS km
    FROM trips
    WHERE trip_duration > 0
        AND dropoff_latitude BETWEEN 40.49 AND 40.92
        AND dropoff_longitude BETWEEN -74.27 AND -73.68
)
SELECT weekday, hour_of_day, count(*) AS trip_count, sum(km) AS total_km,
    sum(km) / sum(hours) AS overall_kmh, quantile_cont(km / hours, 0.5) AS median_kmh
FROM measured
GROUP BY ALL
