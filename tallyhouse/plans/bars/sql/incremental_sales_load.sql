WITH batched AS (
    SELECT *, date_trunc('week', received_at)::DATE AS batch FROM sales
),
stable_ids AS (
    SELECT drink, row_number() OVER (ORDER BY min(batch), drink) - 1 AS drink_id
    FROM batched
    GROUP BY drink
)
SELECT bar_id, source_row, sold_at, drink_id, price,
    min(batch) OVER (PARTITION BY bar_id, source_row) AS first_batch,
    batch AS last_batch
FROM batched
JOIN stable_ids USING (drink)
QUALIFY row_number() OVER (PARTITION BY bar_id, source_row ORDER BY received_at DESC) = 1
