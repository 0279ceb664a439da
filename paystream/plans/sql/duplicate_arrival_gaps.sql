SELECT bucket, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT transaction_id) AS BIGINT) AS ids,
       bool_or(gap > 600) AS beyond_dedup_horizon
FROM (
    SELECT transaction_id, gap,
        CASE WHEN gap <= 60 THEN '0-60' WHEN gap <= 600 THEN '61-600' WHEN gap <= 3600 THEN '601-3600' ELSE '>3600' END AS bucket
    FROM (
        SELECT transaction_id,
            (epoch_us(kafka_timestamp) - epoch_us(first_value(kafka_timestamp) OVER w)) / 1000000 AS gap,
            row_number() OVER w AS rn
        FROM classified WHERE rejection_reason IS NULL
        WINDOW w AS (PARTITION BY transaction_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset))
    WHERE rn > 1)
GROUP BY bucket
