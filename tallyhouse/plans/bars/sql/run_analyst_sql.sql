SELECT drink AS drink_name, glass_name, count(DISTINCT bar_id) AS bar_count, count(*) AS sale_count,
    min(list_prices.price) AS lowest_price, max(list_prices.price) AS highest_price
FROM sales
LEFT JOIN list_prices USING (bar_id, drink)
JOIN drink_glasses USING (drink)
JOIN glass_ids USING (glass_name)
GROUP BY drink, glass_name
