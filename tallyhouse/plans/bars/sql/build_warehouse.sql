WITH sold AS (
    SELECT bar_id, drink, count(*) AS sale_count, max(sold_at) AS last_sold_at
    FROM sales
    GROUP BY ALL
),
known_drinks AS (
    SELECT drink, drink AS drink_name, glass_id, glass_name
    FROM drink_glasses
    JOIN glass_ids USING (glass_name)
)
SELECT bar_id, drink_id, bar_sites.bar_name, drink_name, glass_id, glass_name, price, stock,
    sale_count, last_sold_at
FROM sold
JOIN drink_ids USING (drink)
LEFT JOIN bar_sites USING (bar_id)
LEFT JOIN known_drinks USING (drink)
LEFT JOIN list_prices USING (bar_id, drink)
LEFT JOIN stock_levels USING (bar_id, glass_name)
