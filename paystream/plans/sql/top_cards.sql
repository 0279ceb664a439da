SELECT card_id, CAST(count(*) AS BIGINT) AS txn_count FROM silver GROUP BY card_id ORDER BY txn_count DESC, card_id LIMIT 10
