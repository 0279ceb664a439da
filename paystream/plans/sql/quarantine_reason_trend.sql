SELECT to_timestamp(floor(epoch(kafka_timestamp) / 3600) * 3600) AS hour_start, rejection_reason, CAST(count(*) AS BIGINT) AS rejects
FROM quarantine GROUP BY ALL
