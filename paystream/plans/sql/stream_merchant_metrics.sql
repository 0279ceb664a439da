SELECT * FROM closed_merchant_metrics
