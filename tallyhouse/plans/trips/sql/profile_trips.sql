WITH cells AS (
    SELECT column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cab_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
described AS (
    SELECT column_name, (row_number() OVER ())::INT AS position,
        if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type
    FROM (DESCRIBE cab_trips)
),
compared AS (
    SELECT described.*, cells.column_name AS cell,
        if(data_type = 'double', (nullif(value::DOUBLE, 'nan') + 0.0)::VARCHAR, value) AS value
    FROM described
    LEFT JOIN cells USING (column_name)
)
SELECT column_name, position, data_type, count(cell) AS row_count,
    count(cell) - count(value) AS missing_count, count(DISTINCT value) AS distinct_count
FROM compared
GROUP BY ALL
