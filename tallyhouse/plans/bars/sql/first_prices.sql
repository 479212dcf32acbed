SELECT bar_id, drink, price, source_row FROM list_prices
