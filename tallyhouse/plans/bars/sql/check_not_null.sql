WITH counts(table_name, column_name, row_count, present, readable) AS (
    SELECT 'till_rows', 'sale_time', count(*), count(sale_time), count(sold_at) FROM timed_till_rows
    UNION ALL
    SELECT 'till_rows', 'drink', count(*), count(drink), NULL FROM till_rows
    UNION ALL
    SELECT 'till_rows', 'price', count(*), count(*) FILTER (NOT isnan(price)), NULL FROM till_rows
    UNION ALL
    SELECT 'glass_inventory', 'glass_type', count(*), count(glass_type), NULL FROM inventory
    UNION ALL
    SELECT 'glass_inventory', 'stock', count(*), count(stock), count(number) FROM inventory
    UNION ALL
    SELECT 'glass_inventory', 'bar', count(*), count(bar), NULL FROM inventory
    UNION ALL
    SELECT 'drink_catalog', 'drink_name', count(*), count(drink_name), NULL FROM drink_catalog
    UNION ALL
    SELECT 'drink_catalog', 'glass_name', count(*), count(glass_name), NULL FROM drink_catalog
)
SELECT table_name, column_name, row_count,
    row_count - present AS null_count,
    coalesce(present - readable, 0) AS unreadable_count,
    null_count = 0 AND unreadable_count = 0 AS passed
FROM counts
