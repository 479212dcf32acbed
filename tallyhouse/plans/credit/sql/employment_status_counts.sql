SELECT employment_status, count(*) AS account_count,
    row_number() OVER (ORDER BY count(*) DESC, employment_status) AS position
FROM accounts
WHERE employment_status IS NOT NULL
GROUP BY employment_status
