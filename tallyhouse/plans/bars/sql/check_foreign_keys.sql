WITH orphans(relation, missing_key) AS (
    SELECT 'sale_bar', bar_id::VARCHAR FROM till_rows ANTI JOIN bar_sites USING (bar_id)
    UNION ALL
    SELECT 'stock_bar', bar FROM inventory ANTI JOIN bar_sites ON bar = bar_name
    UNION ALL
    SELECT 'catalog_glass', lower(entry.glass_name)
    FROM drink_catalog AS entry
    ANTI JOIN glass_ids ON lower(entry.glass_name) = glass_ids.glass_name
    UNION ALL
    SELECT 'sale_drink', drink
    FROM till_rows
    ANTI JOIN (SELECT drink FROM drink_glasses JOIN glass_ids USING (glass_name)) USING (drink)
)
SELECT relation, missing_key, count(*) AS child_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
