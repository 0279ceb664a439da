SELECT kafka_partition, kafka_offset, transaction_id, raw_json FROM bronze WHERE card_id IS NULL
