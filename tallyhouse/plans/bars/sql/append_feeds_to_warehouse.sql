WITH all_sales AS (
    SELECT false AS is_new, bar_id, drink, sold_at, price,
        source_row AS major, epoch_us(received_at) AS minor
    FROM sales
    UNION ALL
    SELECT true, bar_id, drink, sold_at, price, file_id, line_no FROM feed_sales
),
numbered AS (
    SELECT drink, row_number() OVER (ORDER BY min(is_new), drink) - 1 AS drink_id
    FROM all_sales
    GROUP BY drink
)
SELECT bar_id, drink_id, count(*) FILTER (NOT is_new) AS previous_count, count(*) AS sale_count,
    max(sold_at) AS last_sold_at,
    first(price ORDER BY is_new, major, minor) FILTER (NOT isnan(price)) AS price
FROM all_sales
JOIN numbered USING (drink)
GROUP BY bar_id, drink_id
HAVING bool_or(is_new)
