SELECT to_timestamp(floor(epoch(s.kafka_timestamp) / 86400) * 86400) AS day_start, d.category_code,
    CAST(count(*) AS BIGINT) AS transaction_count, sum(s.amount) AS total_amount,
    avg(CASE WHEN s.status = 'APPROVED' THEN 1.0 ELSE 0.0 END)::DOUBLE AS approval_rate,
    CAST(count(DISTINCT s.merchant_id) AS BIGINT) AS merchants
FROM silver s LEFT JOIN directory d ON s.merchant_id = d.merchant_id GROUP BY ALL
