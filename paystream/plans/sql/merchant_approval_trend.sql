SELECT *, approval_rate - lag(approval_rate) OVER (PARTITION BY merchant_id ORDER BY day_start) AS change FROM (
    SELECT merchant_id, to_timestamp(floor(epoch(kafka_timestamp) / 86400) * 86400) AS day_start, CAST(count(*) AS BIGINT) AS transaction_count,
        avg(CASE WHEN status = 'APPROVED' THEN 1.0 ELSE 0.0 END)::DOUBLE AS approval_rate
    FROM silver GROUP BY ALL)
