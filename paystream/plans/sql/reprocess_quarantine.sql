, sent AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' AND json_type(raw_json, '$.amount') = 'VARCHAR'
                   THEN trim(json_extract_string(raw_json, '$.amount')) END AS amount_text
    FROM quarantine
), mended AS (
    SELECT * REPLACE (
        coalesce(amount, CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount_text AS DOUBLE) END) AS amount,
        CASE WHEN regexp_full_match(currency, ' *[Ii][Nn][Rr] *') THEN 'INR' ELSE currency END AS currency
    ) FROM sent
)
SELECT transaction_id, schema_version, card_id, merchant_id, amount, currency, channel, country, status, event_time, raw_json,
       kafka_partition, kafka_offset, kafka_timestamp, ingested_at, CAST(NULL AS VARCHAR) AS rejection_reason, is_late,
       rejection_reason AS quarantined_for
FROM mended
WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_id IS NOT NULL AND amount > 0 AND (currency IS NULL OR currency = 'INR')
  AND transaction_id NOT IN (SELECT transaction_id FROM silver)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
