SELECT row_no, hour_of_day, trip_duration,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM trips
JOIN (
    SELECT hour_of_day, quantile_cont(trip_duration, 0.25) AS q1,
        quantile_cont(trip_duration, 0.75) AS q3
    FROM trips
    GROUP BY ALL
) USING (hour_of_day)
WHERE trip_duration < lower_fence OR trip_duration > upper_fence
