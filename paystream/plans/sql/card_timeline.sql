SELECT CAST(row_number() OVER (ORDER BY kafka_timestamp, transaction_id) AS INTEGER) AS "rank", transaction_id, kafka_timestamp
FROM silver WHERE card_id = (SELECT card_id FROM silver GROUP BY card_id ORDER BY count(*) DESC, card_id LIMIT 1)
ORDER BY kafka_timestamp, transaction_id LIMIT 30
