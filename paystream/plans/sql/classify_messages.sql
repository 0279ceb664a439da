SELECT schema_version, transaction_id, card_id, merchant_id, amount, currency, channel, country, status, event_time, raw_json, kafka_partition, kafka_offset, kafka_timestamp, ingested_at, rejection_reason, is_late FROM classified
