SELECT sale_date, bar_id, glass_name,
    count(*) FILTER (received_at < '2023-03-13') AS previous_count,
    count(*) AS glass_count, stock AS max_stock, count(*) > stock AS over_stock
FROM stocked_sales
GROUP BY sale_date, bar_id, glass_name, stock
HAVING glass_count > previous_count
