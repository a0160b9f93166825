SELECT *, lag(op) OVER history AS previous_op, lag(kafka_offset) OVER history AS previous_offset,
    lag(price_after) OVER history AS expected_price
FROM stg_listings
WHERE listing_id IS NOT NULL AND op IN ('c', 'r', 'u', 'd')
WINDOW history AS (PARTITION BY listing_id ORDER BY kafka_offset, kafka_partition)
