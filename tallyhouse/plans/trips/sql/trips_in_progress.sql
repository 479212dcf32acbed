SELECT instant, count(*) AS trip_count, sum(passenger_count)::BIGINT AS passenger_total
FROM (
    SELECT *, unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 15 MINUTES)) AS instant
    FROM trips
)
WHERE instant >= pickup
GROUP BY ALL
