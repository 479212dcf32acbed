WITH first_sent AS (
    SELECT * FROM sales
    QUALIFY row_number() OVER (PARTITION BY bar_id, source_row ORDER BY received_at) = 1
)
SELECT sale_date, bar_id, glass_name, count(*) AS glass_count, stock AS max_stock,
    count(*) > stock AS over_stock
FROM first_sent
JOIN drink_glasses USING (drink)
JOIN stock_levels USING (bar_id, glass_name)
GROUP BY sale_date, bar_id, glass_name, stock
