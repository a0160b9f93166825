SELECT md5(kafka_partition || '-' || kafka_offset) AS listing_event_id, listing_id, seller_id, category_key,
    location_key,
    coalesce(kind, if(price_differs, 'price_changed', 'updated')) AS event_type,
    price_before, price_after, event_ts, kafka_partition, kafka_offset
FROM keyed_listing_changes
LEFT JOIN (VALUES ('c', 'created'), ('r', 'snapshot'), ('d', 'deleted')) AS kinds(op, kind) USING (op)
