SELECT row_no, try_cast(regexp_extract(id, '^(id)?([0-9]{1,18})$', 2) AS BIGINT) AS id, vendor_id,
    pickup AS pickup_datetime, dropoff AS dropoff_datetime, passenger_count,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS store_and_fwd_flag,
    trip_duration, weekday, hour_of_day
FROM trips
