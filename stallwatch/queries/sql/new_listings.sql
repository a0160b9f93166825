SELECT *, row_number() OVER (ORDER BY kafka_ts_ms, kafka_partition, kafka_offset) AS place
FROM scored_changes
WHERE op != 'u'
