SELECT *, row_number() OVER (ORDER BY trip_count DESC, vendor_id) AS position
FROM (
    SELECT raw.vendor_id, count(*) AS raw_count, count(trips.row_no) AS trip_count
    FROM cab_trips AS raw
    LEFT JOIN trips USING (row_no)
    WHERE raw.vendor_id IS NOT NULL
    GROUP BY ALL
)
