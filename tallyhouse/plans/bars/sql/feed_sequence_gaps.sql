SELECT bar_id, source_row + 1 AS first_missing, next_row - 1 AS last_missing,
    next_row - source_row - 1 AS missing_count
FROM (
    SELECT *, lead(source_row) OVER (PARTITION BY bar_id ORDER BY source_row) AS next_row
    FROM till_rows
)
WHERE next_row > source_row + 1
