SELECT *, row_number() OVER (ORDER BY pickup_datetime, row_no) - 1 AS position
FROM (
    SELECT row_no, id, pickup_datetime, count(*) OVER same_key AS group_size,
        max(row_no) OVER same_key AS last_row_no
    FROM complete_trips
    WINDOW same_key AS (
        PARTITION BY pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude
    )
)
WHERE group_size > 1
