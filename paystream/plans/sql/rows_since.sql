SELECT transaction_id, schema_version, card_id, merchant_id, amount, currency, channel, country, status, event_time, raw_json, kafka_partition, kafka_offset, kafka_timestamp, ingested_at, rejection_reason, is_late FROM silver WHERE kafka_timestamp >= TIMESTAMPTZ '2026-03-20 00:00:00+00'
