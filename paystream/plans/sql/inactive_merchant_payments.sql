SELECT s.merchant_id, d.merchant_name, d.status AS merchant_status, CAST(count(*) AS BIGINT) AS payments,
    CAST(count(*) FILTER (WHERE s.status = 'APPROVED') AS BIGINT) AS approved, sum(s.amount) AS total_amount,
    min(s.kafka_timestamp) AS first_seen, max(s.kafka_timestamp) AS last_seen
FROM silver s JOIN directory d ON s.merchant_id = d.merchant_id
WHERE d.status IN ('suspended', 'closed')
GROUP BY s.merchant_id, d.merchant_name, d.status
