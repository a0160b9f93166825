SELECT DISTINCT ON (listing_id) listing_id, seller_id, risk_score, flags, status, source_partition, source_offset,
    latency_ms
FROM logged_risk_records
WHERE listing_id IS NOT NULL
ORDER BY kafka_ts_ms DESC, kafka_partition DESC, kafka_offset DESC
