SELECT card_id, CAST(count(*) AS BIGINT) AS txn_count FROM silver WHERE kafka_timestamp >= TIMESTAMPTZ '2026-03-20 00:00:00+00' GROUP BY card_id ORDER BY txn_count DESC, card_id LIMIT 10
