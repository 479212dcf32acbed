SELECT row_no, trip_duration, date_diff('second', pickup, dropoff) AS elapsed_seconds,
    (elapsed_seconds % 86400 + 86400) % 86400 AS wrapped_seconds,
    trip_duration <> elapsed_seconds AS differs_elapsed,
    trip_duration <> wrapped_seconds AS differs_wrapped
FROM trips
WHERE differs_elapsed OR differs_wrapped
