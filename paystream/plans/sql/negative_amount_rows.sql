SELECT kafka_partition, kafka_offset, transaction_id, amount FROM bronze WHERE amount < 0
