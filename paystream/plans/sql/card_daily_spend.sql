SELECT card_id, to_timestamp(floor(epoch(kafka_timestamp) / 86400) * 86400) AS day_start, CAST(count(*) AS BIGINT) AS payments,
    coalesce(sum(amount) FILTER (WHERE status = 'APPROVED'), 0.0) AS approved_amount,
    CAST(count(*) FILTER (WHERE status = 'DECLINED') AS BIGINT) AS declines
FROM silver GROUP BY ALL
