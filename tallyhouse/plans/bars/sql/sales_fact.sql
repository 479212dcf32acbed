SELECT bar_id, source_row, sold_at, drink_id FROM sales JOIN drink_ids USING (drink)
