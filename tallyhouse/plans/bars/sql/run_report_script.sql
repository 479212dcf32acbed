SELECT sale_date, bar_id, glass_name, table_name, bar_name, stock AS max_stock, glass_count
FROM daily_usage
JOIN stock_levels USING (bar_id, glass_name)
JOIN (
    VALUES
        ('london', 'overStockLondon'),
        ('budapest', 'overStockBudapest'),
        ('new york', 'overStockNY')
) AS named(bar_name, table_name) USING (bar_name)
