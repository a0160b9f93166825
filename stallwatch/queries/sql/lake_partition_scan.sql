SELECT topic, dt, hour, count(*) AS row_count, count(DISTINCT (kafka_partition, kafka_offset)) AS message_count,
    min(kafka_ts_ms) AS first_kafka_ts_ms, max(kafka_ts_ms) AS last_kafka_ts_ms
FROM raw_lake
GROUP BY topic, dt, hour
