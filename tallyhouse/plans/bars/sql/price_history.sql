WITH changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY bar_id, drink ORDER BY sold_at, source_row, received_at
    ) AS is_change
    FROM sales
    WHERE NOT isnan(price)
),
versions AS (
    SELECT *, count(*) FILTER (is_change) OVER (
        PARTITION BY bar_id, drink ORDER BY sold_at, source_row, received_at
    ) AS version
    FROM changes
)
SELECT bar_id, drink, version, price, min(sold_at) AS valid_from,
    lead(min(sold_at)) OVER (PARTITION BY bar_id, drink ORDER BY version) AS valid_to,
    count(*) AS sale_count
FROM versions
GROUP BY bar_id, drink, version, price
