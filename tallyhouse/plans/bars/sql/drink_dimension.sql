SELECT drink_id, drink AS drink_name, glass_id
FROM drink_ids
JOIN drink_glasses USING (drink)
JOIN glass_ids USING (glass_name)
