SELECT sale_date, bar_id, glass_name, bar_name, stock AS max_stock, glass_count,
    glass_count > stock AS over_stock
FROM daily_usage
JOIN stock_levels USING (bar_id, glass_name)
