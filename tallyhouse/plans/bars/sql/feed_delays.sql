SELECT bar_id, count(*) AS sale_count,
    count(*) FILTER (received_at > sold_at + INTERVAL 72 HOURS) AS late_count,
    count(*) FILTER (received_at < sold_at) AS early_count,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.95) AS p95_hours,
    max(hours)::BIGINT AS max_hours
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(sold_at)) / 3.6e9) AS hours FROM sales)
GROUP BY bar_id
