WITH RECURSIVE links AS (
    SELECT one.row_no, other.row_no AS linked
    FROM trips AS one
    JOIN trips AS other USING (vendor_id, trip_duration)
    WHERE one.row_no <> other.row_no
        AND abs(date_diff('second', one.pickup, other.pickup)) <= 30
        AND abs(one.pickup_longitude - other.pickup_longitude) < 0.000205
        AND abs(one.pickup_latitude - other.pickup_latitude) < 0.000205
),
reach(row_no, reached) AS (
    SELECT * FROM links
    UNION
    SELECT reach.row_no, linked FROM reach JOIN links ON reached = links.row_no
)
SELECT row_no, max(reached) AS kept_row_no, count(*) AS group_size FROM reach GROUP BY ALL
