-- The detector's risk records with every flag but the estimated near_duplicate.
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, e.listing_id, e.seller_id, op, event_ts,
    [flag FOR flag IN [
        if(is_duplicate_image, 'duplicate_image', NULL), if(is_velocity, 'seller_velocity', NULL),
        if(is_churn, 'price_churn', NULL), b.price_flag, m.price_flag, if(is_shared_phone, 'shared_phone', NULL)
    ] IF flag IS NOT NULL] AS flags
FROM scored_events e
LEFT JOIN duplicate_image_events USING (kafka_partition, kafka_offset)
LEFT JOIN stream_seller_velocity USING (kafka_partition, kafka_offset)
LEFT JOIN stream_price_churn USING (kafka_partition, kafka_offset)
LEFT JOIN price_benchmark_check b USING (kafka_partition, kafka_offset)
LEFT JOIN price_rolling_median m USING (kafka_partition, kafka_offset)
LEFT JOIN stream_shared_phone USING (kafka_partition, kafka_offset)
