SELECT window_start, merchant_id, transaction_count, 1 - approval_rate AS decline_share
FROM merchant_metrics WHERE transaction_count >= 10 AND approval_rate <= 0.5
