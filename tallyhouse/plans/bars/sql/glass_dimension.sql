SELECT glass_id, glass_name, max(number) AS max_stock, max(bar) AS max_bar
FROM inventory
JOIN glass_ids USING (glass_name)
GROUP BY ALL
