WITH headers AS (
    SELECT file_id, string_split(lower(line), ',') AS names FROM trip_lines WHERE line_no = 1
),
placed AS (
    SELECT file_id, [
        nullif(string_split(line, ',')[list_position(names, name)], '')
        FOR name IN [
            'id', 'pickup_datetime', 'dropoff_datetime', 'store_and_fwd_flag',
            'vendor_id', 'passenger_count', 'trip_duration',
            'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude'
        ]
    ] AS fields
    FROM trip_lines
    JOIN headers USING (file_id)
    WHERE line_no > 1 AND line <> '' AND len(string_split(line, ',')) = len(names)
)
SELECT file_id, fields[1] AS id, fields[5]::BIGINT AS vendor_id,
    fields[2] AS pickup_datetime, fields[3] AS dropoff_datetime,
    fields[6]::BIGINT AS passenger_count,
    fields[8]::DOUBLE AS pickup_longitude, fields[9]::DOUBLE AS pickup_latitude,
    fields[10]::DOUBLE AS dropoff_longitude, fields[11]::DOUBLE AS dropoff_latitude,
    fields[4] AS store_and_fwd_flag, fields[7]::BIGINT AS trip_duration
FROM placed
WHERE [field FOR field IN fields[5:7] IF NOT regexp_full_match(field, '-?[0-9]{1,18}')] = []
    AND [
        field FOR field IN fields[8:11]
        IF NOT regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
    ] = []
