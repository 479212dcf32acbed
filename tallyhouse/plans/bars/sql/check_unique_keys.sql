WITH keys(table_name, key_1, key_2) AS (
    SELECT 'till_rows', bar_id::VARCHAR, source_row::VARCHAR FROM till_rows
    UNION ALL SELECT 'glass_inventory', bar, glass_name FROM inventory
    UNION ALL SELECT 'drink_catalog', lower(drink_name), '' FROM drink_catalog
    UNION ALL SELECT 'cab_trips', id, '' FROM cab_trips
)
SELECT table_name, key_1, key_2, count(*) AS row_count
FROM keys
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
