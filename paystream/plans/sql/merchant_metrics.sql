SELECT * FROM merchant_metrics
