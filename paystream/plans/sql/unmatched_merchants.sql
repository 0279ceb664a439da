SELECT merchant_id, CAST(count(*) AS BIGINT) AS transactions, sum(amount) AS total_amount, min(kafka_timestamp) AS first_seen
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM merchant_directory d WHERE d.merchant_id = s.merchant_id) GROUP BY merchant_id
