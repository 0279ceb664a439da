SELECT * FROM closed_merchant_metrics ORDER BY window_start, merchant_id LIMIT 30
