SELECT kafka_partition, kafka_offset, listing_id, e.location, price, median_price::DOUBLE AS median_price,
    CASE WHEN price / nullif(median_price::DOUBLE, 0) < 0.4 THEN 'price_anomaly_low'
        WHEN price / nullif(median_price::DOUBLE, 0) > 3.0 THEN 'price_anomaly_high' END AS price_flag
FROM scored_changes e LEFT JOIN benchmark_prices b USING (category, location)
WHERE e.category = 'property'
