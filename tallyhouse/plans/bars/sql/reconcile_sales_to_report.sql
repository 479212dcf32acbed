SELECT bar_id,
    CASE
        WHEN drink IS NULL THEN 'no_drink'
        WHEN sold_at IS NULL THEN 'bad_time'
        WHEN bar_sites.bar_name IS NULL THEN 'unknown_bar'
        WHEN glass_name IS NULL THEN 'no_glass'
        WHEN stock IS NULL THEN 'no_stock'
        ELSE 'reported'
    END AS outcome,
    count(*) AS row_count
FROM timed_till_rows
LEFT JOIN bar_sites USING (bar_id)
LEFT JOIN drink_glasses USING (drink)
LEFT JOIN stock_levels USING (bar_id, glass_name)
GROUP BY ALL
