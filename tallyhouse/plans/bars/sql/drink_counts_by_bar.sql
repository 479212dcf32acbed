SELECT *,
    row_number() OVER (PARTITION BY bar_id ORDER BY row_count DESC, drink) AS position,
    row_count / sum(row_count) OVER (PARTITION BY bar_id) AS share
FROM (SELECT bar_id, drink, count(*) AS row_count FROM till_rows GROUP BY ALL)
WHERE drink IS NOT NULL
