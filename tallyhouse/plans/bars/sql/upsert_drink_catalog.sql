WITH snapshot AS (
    SELECT lower(drink_name) AS drink_key, lower(glass_name) AS old_glass, catalog_order
    FROM drink_catalog
    WHERE drink_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY drink_key ORDER BY catalog_order) = 1
),
newest AS (
    SELECT lower(drink_name) AS drink_key, lower(glass_name) AS new_glass, response_id
    FROM reply_hits
    WHERE drink_name IS NOT NULL AND glass_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY drink_key ORDER BY fetched_at DESC, response_id DESC, position
    ) = 1
)
SELECT drink_key, coalesce(new_glass, old_glass) AS glass_name, response_id,
    CASE
        WHEN catalog_order IS NULL THEN 'inserted'
        WHEN coalesce(new_glass, old_glass) IS DISTINCT FROM old_glass THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM snapshot
FULL JOIN newest USING (drink_key)
