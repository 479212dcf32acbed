SELECT bar_id, date_trunc('hour', sold_at) AS hour_start, count(*) AS sale_count,
    count(DISTINCT drink) AS drink_count
FROM sales
WHERE received_at <= sold_at + INTERVAL 72 HOURS
GROUP BY ALL
