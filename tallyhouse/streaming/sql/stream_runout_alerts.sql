SELECT sale_date, bar_id, glass_name, source_row, sold_at, received_at, stock
FROM stocked_sales
QUALIFY row_number() OVER (
    PARTITION BY sale_date, bar_id, glass_name ORDER BY received_at, source_row
) = stock + 1
