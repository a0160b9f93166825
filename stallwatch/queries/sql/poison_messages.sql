SELECT topic, kafka_partition, kafka_offset, message_value FROM checked_changes WHERE NOT is_valid
