SELECT "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
    max("timestamp") AS max_timestamp, arg_max("timestamp", "offset") AS last_offset_timestamp
FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM payment_messages) GROUP BY "partition"
