WITH usual_prices AS (
    SELECT bar_id, drink, price AS usual_price, count(*) AS usual_count,
        (sum(count(*)) OVER (PARTITION BY bar_id, drink))::BIGINT AS sale_count
    FROM sales
    WHERE NOT isnan(price)
    GROUP BY bar_id, drink, price
    QUALIFY row_number() OVER (PARTITION BY bar_id, drink ORDER BY count(*) DESC, price) = 1
)
SELECT bar_id, drink, price AS list_price, usual_price, usual_count, sale_count, CASE
    WHEN price <= 0 THEN 'not_positive'
    WHEN usual_price > 0 AND price >= 2 * usual_price THEN 'too_high'
    WHEN 2 * price <= usual_price THEN 'too_low'
END AS fault
FROM list_prices
JOIN usual_prices USING (bar_id, drink)
WHERE fault IS NOT NULL
