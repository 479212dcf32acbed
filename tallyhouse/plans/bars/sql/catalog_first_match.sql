SELECT drink, count(hit_rank) AS hit_count,
    max(catalog_order) FILTER (hit_rank = 1) AS catalog_order,
    max(lower(glass_name)) FILTER (hit_rank = 1) AS glass_name
FROM (SELECT DISTINCT drink FROM till_rows WHERE drink IS NOT NULL)
LEFT JOIN catalog_hits USING (drink)
GROUP BY drink
