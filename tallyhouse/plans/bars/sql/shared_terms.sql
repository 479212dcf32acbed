-- A time is readable if writing it back in the same pattern gives the same text.
timed_till_rows AS (
    SELECT *, CASE sale_time
        WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') THEN parsed
        WHEN strftime(parsed, '%Y/%m/%d %H:%M:%S') THEN parsed
        WHEN strftime(parsed, '%m-%d-%Y %H:%M') THEN parsed
    END AS sold_at
    FROM (
        SELECT *, try_strptime(
            sale_time, ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S', '%m-%d-%Y %H:%M']
        ) AS parsed
        FROM till_rows
    )
),
sales AS (
    SELECT bar_id, source_row, sold_at, sold_at::DATE AS sale_date, drink, price, received_at
    FROM timed_till_rows
    WHERE drink IS NOT NULL AND sold_at IS NOT NULL
),
drink_ids AS (
    SELECT drink, row_number() OVER (ORDER BY drink) - 1 AS drink_id FROM sales GROUP BY drink
),
list_prices AS (
    SELECT bar_id, drink, price, source_row
    FROM sales
    WHERE NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY bar_id, drink ORDER BY source_row, received_at) = 1
),
catalog_hits AS (
    SELECT *, row_number() OVER (
        PARTITION BY drink ORDER BY lower(drink_name) <> lower(drink), catalog_order
    ) AS hit_rank
    FROM (SELECT DISTINCT drink FROM till_rows)
    JOIN drink_catalog ON contains(lower(drink_name), lower(drink))
),
drink_glasses AS (
    SELECT drink, lower(glass_name) AS glass_name
    FROM catalog_hits
    WHERE hit_rank = 1 AND glass_name IS NOT NULL
),
tidy_counts AS (
    SELECT *,
        if(glass_type = 'coper mug', 'copper mug', glass_type) AS glass_name,
        try_cast(regexp_extract(stock, '^([0-9]{1,18})([^0-9]|$)', 1) AS BIGINT) AS number
    FROM (SELECT * FROM glass_inventory UNION ALL BY NAME SELECT * FROM stock_recounts)
),
inventory AS (
    SELECT * FROM tidy_counts WHERE recount_id IS NULL
),
recounts AS (
    SELECT bar_id, glass_name, number, counted_at, recount_id
    FROM tidy_counts
    JOIN bar_sites ON bar = bar_name
    WHERE glass_name IS NOT NULL AND number IS NOT NULL AND counted_at IS NOT NULL
),
glass_ids AS (
    SELECT glass_name, row_number() OVER (ORDER BY glass_name) - 1 AS glass_id
    FROM inventory
    WHERE glass_name IS NOT NULL
    GROUP BY glass_name
),
stock_levels AS (
    SELECT bar_id, bar_name, glass_name, max(number) AS stock, count(*) AS row_count
    FROM inventory
    JOIN bar_sites ON bar = bar_name
    WHERE glass_name IS NOT NULL AND number IS NOT NULL
    GROUP BY ALL
),
daily_usage AS (
    SELECT sale_date, bar_id, glass_name, count(*) AS glass_count
    FROM sales
    JOIN drink_glasses USING (drink)
    GROUP BY ALL
),
stocked_sales AS (
    SELECT *
    FROM sales
    JOIN drink_glasses USING (drink)
    JOIN stock_levels USING (bar_id, glass_name)
),
purchase_plan AS (
    SELECT bar_id, glass_name, stock, max(glass_count) AS peak_daily_count,
        count(*) FILTER (glass_count > stock) AS days_over_stock,
        greatest(max(glass_count) - stock, 0) AS to_buy,
        greatest(stock - max(glass_count), 0) AS spare
    FROM (
        SELECT bar_id, glass_name,
            coalesce(stock, 0) AS stock, coalesce(glass_count, 0) AS glass_count
        FROM daily_usage
        FULL JOIN stock_levels USING (bar_id, glass_name)
    )
    JOIN bar_sites USING (bar_id)
    GROUP BY bar_id, glass_name, stock
),
replies AS (
    SELECT *, CASE json_type(reply)
        WHEN 'OBJECT' THEN coalesce(json_array_length(reply, '$.drinks'), 0)::INT
    END AS hit_count
    FROM (SELECT *, if(json_valid(body), body, NULL) AS reply FROM catalog_responses)
),
reply_hits AS (
    SELECT response_id, position::INT AS position, fetched_at, term, hit_count,
        reply ->> format('$.drinks[{}].strDrink', position - 1) AS drink_name,
        reply ->> format('$.drinks[{}].strGlass', position - 1) AS glass_name
    FROM (SELECT *, unnest(generate_series(1, hit_count)) AS position FROM replies)
),
comma_parts AS (
    SELECT *, regexp_extract(
        line,
        format('^({0}),({0}),({0}),({0})$', '"(?:[^"]|"")*"|[^",][^,]*|'),
        ['a', 'b', 'c', 'd']
    ) AS parts
    FROM feed_lines
    WHERE layout IN ('comma_ymd', 'comma_mdy') AND line_no <> 1
),
feed_fields AS (
    SELECT file_id, line_no, bar_id, layout, string_split(line, chr(9)) AS fields
    FROM feed_lines
    WHERE layout = 'tab'
    UNION ALL
    SELECT file_id, line_no, bar_id, layout, [
        if(part LIKE '"%', replace(part[2:-2], '""', '"'), part)
        FOR part IN [parts.a, parts.b, parts.c, parts.d]
    ]
    FROM comma_parts
),
feed_sales AS (
    SELECT file_id, line_no, bar_id, try_cast(fields[1] AS BIGINT) AS source_row,
        try_strptime(fields[2], ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S', '%m-%d-%Y %H:%M'])
            AS sold_at,
        fields[3] AS drink, try_cast(fields[4] AS DOUBLE) AS price
    FROM feed_fields
    WHERE len(fields) = 4
        AND regexp_full_match(fields[1], '[0-9]{1,18}')
        AND fields[2] = CASE layout
            WHEN 'tab' THEN strftime(sold_at, '%Y-%m-%d %H:%M:%S')
            WHEN 'comma_ymd' THEN strftime(sold_at, '%Y/%m/%d %H:%M:%S')
            WHEN 'comma_mdy' THEN strftime(sold_at, '%m-%d-%Y %H:%M')
        END
        AND fields[3] <> ''
        AND regexp_full_match(fields[4], '(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)?')
)
