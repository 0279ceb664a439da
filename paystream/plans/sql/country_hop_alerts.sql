SELECT card_id, transaction_id, prev_id AS prev_transaction_id, prev_country AS from_country, country AS to_country,
    (epoch_us(kafka_timestamp) - epoch_us(prev_ts)) / 1e6 AS gap_seconds FROM (
    SELECT card_id, transaction_id, country, kafka_timestamp,
        lag(transaction_id) OVER w AS prev_id, lag(country) OVER w AS prev_country, lag(kafka_timestamp) OVER w AS prev_ts
    FROM silver WINDOW w AS (PARTITION BY card_id ORDER BY kafka_timestamp, transaction_id))
WHERE country IS NOT NULL AND prev_country IS NOT NULL AND country <> prev_country
  AND epoch_us(kafka_timestamp) - epoch_us(prev_ts) <= 3600000000
