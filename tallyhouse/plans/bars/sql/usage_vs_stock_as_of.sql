SELECT sale_date, used.bar_id, used.glass_name, glass_count,
    coalesce(number, opening.stock) AS stock,
    counted_at,
    glass_count > coalesce(number, opening.stock) AS over_stock
FROM daily_usage AS used
JOIN bar_sites USING (bar_id)
LEFT JOIN stock_levels AS opening USING (bar_id, glass_name)
LEFT JOIN recounts
    ON recounts.bar_id = used.bar_id AND recounts.glass_name = used.glass_name
    AND counted_at < sale_date
QUALIFY row_number() OVER (
    PARTITION BY sale_date, used.bar_id, used.glass_name ORDER BY counted_at DESC, recount_id DESC
) = 1
