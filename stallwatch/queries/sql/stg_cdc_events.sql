SELECT DISTINCT topic, kafka_partition, kafka_offset, make_timestamp_ms(kafka_ts_ms) AS kafka_ts,
    op, key_json, source_ts_ms, before_json, after_json, ifnull(after_json, before_json) AS row_json
FROM raw_lake
