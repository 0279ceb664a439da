SELECT kafka_partition, kafka_offset, transaction_id, currency FROM bronze WHERE currency IS NOT NULL AND currency <> 'INR'
