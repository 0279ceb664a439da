SELECT to_timestamp(floor(epoch(kafka_timestamp) / 3600) * 3600) AS hour_start, CAST(count(*) AS BIGINT) AS "rows",
    CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_rows, CAST(count(*) FILTER (WHERE is_late IS NULL) AS BIGINT) AS unknown_rows,
    count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM silver GROUP BY ALL
