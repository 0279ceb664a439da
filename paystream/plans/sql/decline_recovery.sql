, declines AS (
    SELECT merchant_id, amount, EXISTS (
        SELECT 1 FROM silver a
        WHERE a.status = 'APPROVED' AND a.card_id = d.card_id AND a.merchant_id = d.merchant_id
          AND a.kafka_timestamp > d.kafka_timestamp AND a.kafka_timestamp <= d.kafka_timestamp + INTERVAL 24 HOUR
    ) AS recovered
    FROM silver d WHERE status = 'DECLINED'
)
SELECT merchant_id, CAST(count(*) AS BIGINT) AS declines, CAST(count(*) FILTER (recovered) AS BIGINT) AS recovered,
       count(*) FILTER (recovered) / count(*) AS recovery_rate, coalesce(sum(amount) FILTER (NOT recovered), 0) AS lost_amount
FROM declines GROUP BY merchant_id
