-- An example for analysts: how widely each drink sells, and how much its list price varies.

DROP TABLE IF EXISTS menu_sales;
CREATE TABLE menu_sales USING parquet AS
SELECT bar_id, drink_id, COUNT(*) AS sale_count FROM sales GROUP BY ALL;

DROP TABLE IF EXISTS menu_review;
CREATE TABLE menu_review USING parquet AS
SELECT drink_name, glass_name, COUNT(*) AS bar_count, SUM(sale_count) AS sale_count,
    MIN(price) AS lowest_price, MAX(price) AS highest_price
FROM menu_sales
LEFT JOIN prices USING (bar_id, drink_id)
JOIN drinks_dim USING (drink_id)
JOIN glasses_dim USING (glass_id)
GROUP BY ALL;
