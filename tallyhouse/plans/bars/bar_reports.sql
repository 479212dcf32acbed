-- One table per flagship bar, from which its staff decide on glass purchases.
-- The sales are read once, into usage_by_bar. To add a bar, name it here and give it a table.

DECLARE flagship_names ARRAY<STRING> DEFAULT array('london', 'budapest', 'new york');
DECLARE flagship_ids ARRAY<BIGINT> DEFAULT array();
SET flagship_ids = (
    SELECT collect_list(bar_id) FROM bar_dim WHERE array_contains(flagship_names, bar_name)
);

DROP TABLE IF EXISTS usage_by_bar;
CREATE TABLE usage_by_bar USING parquet AS
-- The range reaches the scan, which skips the other bars; counting first leaves no hot key to join.
WITH sold AS (
    SELECT CAST(sold_at AS DATE) AS sale_date, bar_id, drink_id, COUNT(*) AS sale_count
    FROM sales
    WHERE bar_id BETWEEN array_min(flagship_ids) AND array_max(flagship_ids)
        AND array_contains(flagship_ids, bar_id)
    GROUP BY ALL
),
served AS (
    SELECT sale_date, bar_id, bar_name, glass_id, SUM(sale_count) AS glass_count
    FROM sold
    JOIN bar_dim USING (bar_id)
    JOIN drinks_dim USING (drink_id)
    GROUP BY ALL
)
SELECT sale_date, bar_id, glass_name, bar_name, stock AS max_stock, glass_count
FROM served
JOIN stock USING (bar_id, glass_id)
JOIN glasses_dim USING (glass_id);

DROP TABLE IF EXISTS overStockLondon;
CREATE TABLE overStockLondon USING parquet AS
SELECT * FROM usage_by_bar WHERE bar_name = 'london';

DROP TABLE IF EXISTS overStockBudapest;
CREATE TABLE overStockBudapest USING parquet AS
SELECT * FROM usage_by_bar WHERE bar_name = 'budapest';

DROP TABLE IF EXISTS overStockNY;
CREATE TABLE overStockNY USING parquet AS
SELECT * FROM usage_by_bar WHERE bar_name = 'new york';
