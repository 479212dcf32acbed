WITH short_days AS (
    SELECT *, sale_date - (
        row_number() OVER (PARTITION BY bar_id, glass_name ORDER BY sale_date)
    )::INT AS streak
    FROM daily_usage
    JOIN stock_levels USING (bar_id, glass_name)
    WHERE glass_count > stock
)
SELECT bar_id, glass_name, min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(*) AS day_count, max(glass_count - stock) AS worst_shortfall
FROM short_days
GROUP BY bar_id, glass_name, streak
