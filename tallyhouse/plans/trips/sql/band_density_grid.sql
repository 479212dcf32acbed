SELECT hour_of_day // 4 * 4 AS band_start, ix, iy,
    count(*) FILTER (is_pickup) AS pickup_count, count(*) FILTER (NOT is_pickup) AS dropoff_count
FROM grid_points
GROUP BY ALL
