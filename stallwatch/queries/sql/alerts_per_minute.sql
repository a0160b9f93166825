SELECT date_trunc('minute', processed_at) AS minute_start,
    count_if(list_has_any(flags, ['near_duplicate', 'duplicate_image']))::BIGINT AS duplicates,
    count_if(list_has_any(flags, ['price_anomaly_low', 'price_anomaly_high']))::BIGINT AS price_anomalies,
    count_if(list_has_any(flags, ['seller_velocity']))::BIGINT AS seller_velocity,
    count_if(list_has_any(flags, ['shared_phone']))::BIGINT AS shared_phone
FROM risk_events
GROUP BY minute_start
