SELECT "partition", to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start,
    CAST(count(*) AS BIGINT) AS messages, CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM payment_messages) GROUP BY ALL
