-- The shared layers, written for DuckDB over views named after the input tables.
-- bronze_all: every message parsed (repeated exports kept); bronze: one row per position.
msg AS (
    SELECT decode("value") AS txt, "partition" AS kafka_partition, "offset" AS kafka_offset,
           "timestamp" AS kafka_timestamp
    FROM payment_messages
),
obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS o FROM msg
),
bronze_all AS (
    SELECT
        CASE WHEN json_type(o, '$.schema_version') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(o, '$.schema_version') AS INTEGER) END AS schema_version,
        CASE WHEN json_type(o, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(o, '$.transaction_id') END AS transaction_id,
        CASE WHEN json_type(o, '$.card_id') = 'VARCHAR' THEN json_extract_string(o, '$.card_id') END AS card_id,
        CASE WHEN json_type(o, '$.merchant_id') = 'VARCHAR' THEN json_extract_string(o, '$.merchant_id') END AS merchant_id,
        CASE WHEN json_type(o, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(o, '$.amount') AS DOUBLE) END AS amount,
        CASE WHEN json_type(o, '$.currency') = 'VARCHAR' THEN json_extract_string(o, '$.currency') END AS currency,
        CASE WHEN json_type(o, '$.channel') = 'VARCHAR' THEN json_extract_string(o, '$.channel') END AS channel,
        CASE WHEN json_type(o, '$.country') = 'VARCHAR' THEN json_extract_string(o, '$.country') END AS country,
        CASE WHEN json_type(o, '$.status') = 'VARCHAR' THEN json_extract_string(o, '$.status') END AS status,
        CASE WHEN json_type(o, '$.event_time') = 'VARCHAR' THEN json_extract_string(o, '$.event_time') END AS event_time,
        txt AS raw_json, kafka_partition, kafka_offset, kafka_timestamp,
        CAST(NULL AS TIMESTAMPTZ) AS ingested_at
    FROM obj
),
bronze AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM bronze_all
),
classified AS (
    SELECT *,
        CASE
            WHEN card_id IS NULL THEN 'missing_card_id'
            WHEN merchant_id IS NULL THEN 'missing_merchant_id'
            WHEN transaction_id IS NULL THEN 'unparseable_json'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN amount <= 0 THEN 'non_positive_amount'
            WHEN currency IS NOT NULL AND currency <> 'INR' THEN 'invalid_currency'
        END AS rejection_reason,
        floor(epoch(kafka_timestamp)) - floor(epoch(
            CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                 THEN TRY_CAST(event_time AS TIMESTAMPTZ) END)) > 120 AS is_late
    FROM bronze
),
quarantine AS (
    SELECT * FROM classified WHERE rejection_reason IS NOT NULL
),
deduped AS (
    SELECT * FROM classified WHERE rejection_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
),
unseen AS (
    SELECT * FROM deduped d
    WHERE NOT EXISTS (SELECT 1 FROM settled_transactions s WHERE s.transaction_id = d.transaction_id)
),
silver AS (
    SELECT transaction_id, schema_version, card_id, merchant_id, amount, currency, channel, country, status,
           event_time, raw_json, kafka_partition, kafka_offset, kafka_timestamp, ingested_at, rejection_reason, is_late
    FROM settled_transactions
    UNION ALL
    SELECT transaction_id, schema_version, card_id, merchant_id, amount, currency, channel, country, status,
           event_time, raw_json, kafka_partition, kafka_offset, kafka_timestamp, ingested_at, rejection_reason, is_late
    FROM unseen
),
merchant_metrics AS (
    SELECT to_timestamp(floor(epoch(kafka_timestamp) / 300) * 300) AS window_start,
           to_timestamp(floor(epoch(kafka_timestamp) / 300) * 300 + 300) AS window_end,
           merchant_id,
           CAST(count(*) AS BIGINT) AS transaction_count,
           sum(amount) AS total_amount,
           avg(CASE WHEN status = 'APPROVED' THEN 1.0 ELSE 0.0 END)::DOUBLE AS approval_rate
    FROM silver GROUP BY ALL
),
velocity_alerts AS (
    SELECT to_timestamp(s) AS window_start, to_timestamp(s + 300) AS window_end, card_id,
           CAST(count(*) AS BIGINT) AS txn_count_in_window
    FROM (SELECT card_id, floor(epoch(kafka_timestamp) / 60) * 60 - k * 60 AS s
          FROM silver, (SELECT unnest(range(5)) AS k))
    GROUP BY s, card_id HAVING count(*) >= 5
),
daily_summary AS (
    SELECT to_timestamp(floor(epoch(kafka_timestamp) / 86400) * 86400) AS day_start,
           to_timestamp(floor(epoch(kafka_timestamp) / 86400) * 86400 + 86400) AS day_end,
           country, channel,
           CAST(count(*) AS BIGINT) AS transaction_count,
           sum(amount) AS total_amount,
           avg(CASE WHEN status = 'APPROVED' THEN 1.0 ELSE 0.0 END)::DOUBLE AS approval_rate
    FROM silver GROUP BY ALL
),
watermark AS (
    SELECT max(kafka_timestamp) - INTERVAL 10 MINUTE AS w FROM silver
),
closed_merchant_metrics AS (
    SELECT * FROM merchant_metrics WHERE window_end <= (SELECT w FROM watermark)
),
closed_velocity_alerts AS (
    SELECT * FROM velocity_alerts WHERE window_end <= (SELECT w FROM watermark)
),
closed_daily_summary AS (
    SELECT * FROM daily_summary WHERE day_end <= (SELECT w FROM watermark)
),
directory AS (
    SELECT DISTINCT ON (merchant_id) * FROM merchant_directory
)
