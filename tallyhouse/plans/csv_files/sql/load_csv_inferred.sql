WITH csv_lines AS (
    SELECT 'trips' AS source, file_id, line_no, line FROM trip_lines
    UNION ALL
    SELECT 'feeds', file_id, line_no, line
    FROM feed_lines
    WHERE layout IN ('comma_ymd', 'comma_mdy')
),
split AS (
    SELECT *, [
        if(
            part LIKE '"%',
            replace(regexp_extract(part, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(part, '^"(?:[^"]|"")*"', ''),
            part
        )
        FOR part IN regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?),', 1)
    ] AS fields
    FROM csv_lines
    WHERE regexp_full_match(line || ',', '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*')
),
headers AS (
    SELECT source, file_id, line AS header, fields AS names FROM split WHERE line_no = 1
),
cells AS (
    SELECT header, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS value
    FROM split JOIN headers USING (source, file_id)
    WHERE line_no > 1 AND line <> '' AND len(fields) = len(names)
),
typed AS (
    SELECT *, CASE
        WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) OVER own THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')) OVER own
            THEN 'double'
        ELSE 'string'
    END AS data_type
    FROM cells
    WINDOW own AS (PARTITION BY header, position)
)
SELECT header, position::INT AS position, column_name, coalesce(data_type, 'string') AS data_type,
    count(data_type) AS row_count, count(data_type) - count(value) AS null_count,
    CASE data_type
        WHEN 'bigint' THEN count(DISTINCT try_cast(value AS BIGINT))
        WHEN 'double' THEN count(DISTINCT try_cast(value AS DOUBLE))
        ELSE count(DISTINCT value)
    END AS distinct_count,
    avg(if(data_type = 'string', length(value), try_cast(value AS DOUBLE))) AS mean
FROM (
    SELECT DISTINCT header, generate_subscripts(names, 1) AS position, unnest(names) AS column_name
    FROM headers
)
LEFT JOIN typed USING (header, position)
GROUP BY header, position, column_name, typed.data_type
