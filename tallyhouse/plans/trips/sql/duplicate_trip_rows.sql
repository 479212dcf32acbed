SELECT row_no, id, copy_count, first_row_no
FROM complete_trips
NATURAL JOIN (
    SELECT * EXCLUDE (row_no), count(*) AS copy_count, min(row_no) AS first_row_no
    FROM complete_trips
    GROUP BY ALL
)
WHERE copy_count > 1
