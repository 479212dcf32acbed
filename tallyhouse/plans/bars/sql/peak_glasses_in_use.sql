WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY bar_id, glass_name ORDER BY sold_at
        RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW
    ) AS in_use
    FROM stocked_sales
)
SELECT bar_id, glass_name, stock, max(in_use) AS peak_in_use,
    first(sold_at ORDER BY in_use DESC, sold_at) AS peak_at,
    count(*) FILTER (in_use > stock) AS short_sales
FROM loads
GROUP BY ALL
