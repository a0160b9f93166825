SELECT md5(concat_ws('-', source_partition, source_offset)) AS risk_event_id,
    listing_id, seller_id, risk_score, status, flags, event_ts, latency_ms,
    flags && ['near_duplicate'] AS is_near_duplicate,
    flags && ['duplicate_image'] AS is_duplicate_image,
    flags && ['seller_velocity'] AS is_seller_velocity,
    flags && ['shared_phone'] AS is_shared_phone,
    flags && ['price_anomaly_low', 'price_anomaly_high'] AS is_price_anomaly
FROM stg_risk_events
