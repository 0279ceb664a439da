SELECT field, CAST(count(DISTINCT (kafka_partition, kafka_offset)) AS BIGINT) AS messages FROM (
    SELECT kafka_partition, kafka_offset, unnest(json_keys(o)) AS field
    FROM (SELECT kafka_partition, kafka_offset, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS o FROM bronze)
    WHERE o IS NOT NULL)
WHERE field NOT IN ('schema_version', 'transaction_id', 'card_id', 'merchant_id', 'amount', 'currency', 'channel', 'country', 'status', 'event_time')
GROUP BY field
