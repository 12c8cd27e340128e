SELECT product_id, location_id, shelf, bin, quantity, modified_ts FROM stock_level
