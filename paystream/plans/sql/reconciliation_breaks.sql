, ids AS (
    SELECT transaction_id, 1 AS landed, 0 AS quarantined, 0 AS cleaned FROM bronze
    UNION ALL SELECT transaction_id, 0, 1, 0 FROM quarantine
    UNION ALL SELECT transaction_id, 0, 0, 1 FROM silver WHERE (kafka_partition, kafka_offset) IN (SELECT (kafka_partition, kafka_offset) FROM bronze)
)
SELECT transaction_id, CAST(sum(landed) AS BIGINT) AS landed, CAST(sum(quarantined) AS BIGINT) AS quarantined, CAST(sum(cleaned) AS BIGINT) AS cleaned,
       CAST(sum(cleaned) + sum(quarantined) - (sum(landed) > 0)::INT AS BIGINT) AS difference
FROM ids GROUP BY transaction_id HAVING sum(cleaned) + sum(quarantined) - (sum(landed) > 0)::INT <> 0
