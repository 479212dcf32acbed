SELECT * FROM cab_trips ORDER BY row_no LIMIT 5
