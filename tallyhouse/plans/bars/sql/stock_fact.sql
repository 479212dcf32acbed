SELECT bar_id, glass_id, stock, row_count FROM stock_levels JOIN glass_ids USING (glass_name)
