SELECT kafka_partition, kafka_offset, kafka_ts_ms, op, listing_id, seller_id, category, subcategory, location, price,
    created_at, epoch_ms(source_ts_ms) AS event_ts
FROM scored_changes
