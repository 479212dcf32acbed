SELECT chunk_no, count(*) AS report_count, min(first_score) AS min_score,
    max(first_score) AS max_score
FROM (
    SELECT first_score, (row_number() OVER (ORDER BY first_score) - 1) // 50 AS chunk_no
    FROM reports
    WHERE first_score IS NOT NULL
)
GROUP BY ALL
