SELECT kafka_partition, kafka_offset, raw_json FROM bronze WHERE transaction_id IS NULL
