SELECT decode("key") AS kafka_key, decode("value") AS kafka_value, "partition", "offset", "timestamp" FROM payment_messages
