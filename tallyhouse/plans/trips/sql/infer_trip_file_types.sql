WITH split AS (
    SELECT file_id, line_no, string_split(line, ',') AS fields FROM trip_lines
),
cells AS (
    SELECT file_id, line_no, len(fields) AS width, unnest(fields) AS value,
        generate_subscripts(fields, 1)::INT AS position
    FROM split
)
SELECT file_id, position, header.value AS column_name, count(cell.value) AS row_count,
    count(*) FILTER (cell.value = '') AS empty_count,
    CASE
        WHEN bool_and(regexp_full_match(nullif(cell.value, ''), '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(
            regexp_full_match(nullif(cell.value, ''), '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        ) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (SELECT * FROM cells WHERE line_no = 1) AS header
LEFT JOIN (SELECT * FROM cells WHERE line_no > 1) AS cell USING (file_id, width, position)
GROUP BY file_id, position, header.value
