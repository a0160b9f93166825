SELECT kafka_partition, kafka_offset, listing_id, op, previous_offset, expected_price, price_before
FROM chained_listing_changes
WHERE op IN ('u', 'd') AND previous_op IS NOT NULL AND price_before IS DISTINCT FROM expected_price
