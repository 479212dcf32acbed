SELECT row_no, id, pickup_datetime,
    row_number() OVER (ORDER BY pickup_datetime NULLS LAST, row_no) - 1 AS position
FROM cab_trips
