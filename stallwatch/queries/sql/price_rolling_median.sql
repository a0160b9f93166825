WITH compared AS (
    SELECT kafka_partition, kafka_offset, listing_id, price, (count(*) OVER history)::INTEGER AS history_size,
        if(count(*) OVER history >= 20, median(price) OVER history, NULL) AS median_price
    FROM scored_changes
    WHERE category != 'property'
    WINDOW history AS (
        PARTITION BY category, subcategory ORDER BY kafka_ts_ms, kafka_partition, kafka_offset
        ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING
    )
)
SELECT *,
    CASE WHEN price / nullif(median_price, 0) < 0.4 THEN 'price_anomaly_low'
        WHEN price / nullif(median_price, 0) > 3.0 THEN 'price_anomaly_high' END AS price_flag
FROM compared
