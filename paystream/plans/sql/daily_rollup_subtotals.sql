SELECT day_start, CAST(2 - grouping(country) - grouping(channel) AS INTEGER) AS level, country, channel,
    CAST(count(*) AS BIGINT) AS transaction_count, sum(amount) AS total_amount,
    avg(CASE WHEN status = 'APPROVED' THEN 1.0 ELSE 0.0 END)::DOUBLE AS approval_rate
FROM (SELECT to_timestamp(floor(epoch(kafka_timestamp) / 86400) * 86400) AS day_start, * EXCLUDE (kafka_timestamp) FROM silver)
GROUP BY GROUPING SETS ((day_start, country, channel), (day_start, country), (day_start))
