SELECT * EXCLUDE (line_no) FROM feed_sales
