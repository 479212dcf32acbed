SELECT bar_id, sale_date, count(*) AS sale_count,
    round(coalesce(sum(sales.price) FILTER (NOT isnan(sales.price)), 0), 2) AS charged_total,
    round(coalesce(sum(list_prices.price), 0), 2) AS list_total,
    count(*) FILTER (NOT isnan(sales.price) AND sales.price <> list_prices.price) AS off_list_count
FROM sales
LEFT JOIN list_prices USING (bar_id, drink)
GROUP BY ALL
