SELECT kafka_partition, kafka_offset, listing_id, seller_id, op, event_ts
FROM stg_listings ANTI JOIN stg_risk_events ON source_partition = kafka_partition AND source_offset = kafka_offset
WHERE listing_id IS NOT NULL AND (op IN ('c', 'r') OR op = 'u' AND price_before != price_after)
