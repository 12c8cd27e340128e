SELECT unnest(product_ids) AS product_id, offer_id, description, discount_pct, offer_type, offer_category,
       start_ts, end_ts, min_qty, max_qty
FROM special_offer
