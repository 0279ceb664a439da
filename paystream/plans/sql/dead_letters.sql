SELECT kafka_partition, kafka_offset, transaction_id AS "key",
    json_object('rejection_reason', rejection_reason, 'raw_json', raw_json, 'kafka_partition', kafka_partition,
                'kafka_offset', kafka_offset, 'kafka_timestamp', strftime(kafka_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')) AS "value"
FROM quarantine
