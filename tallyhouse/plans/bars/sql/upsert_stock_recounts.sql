WITH newest AS (
    SELECT * FROM recounts
    QUALIFY row_number() OVER (
        PARTITION BY bar_id, glass_name ORDER BY counted_at DESC, recount_id DESC
    ) = 1
)
SELECT bar_id, glass_name, coalesce(number, opening.stock) AS stock,
    opening.stock AS opening_stock, counted_at,
    CASE
        WHEN opening.stock IS NULL THEN 'inserted'
        WHEN number <> opening.stock THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM stock_levels AS opening
FULL JOIN newest USING (bar_id, glass_name)
