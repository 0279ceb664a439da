SELECT card_id, merchant_id, min(kafka_timestamp) AS first_seen,
    arg_min(transaction_id, (kafka_timestamp, transaction_id)) AS first_transaction_id, CAST(count(*) AS BIGINT) AS payments
FROM silver GROUP BY card_id, merchant_id
