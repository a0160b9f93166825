SELECT listing_id, (count(*) FILTER (op != 'd') OVER history)::INTEGER AS version, price_after AS price,
    event_ts AS valid_from, lead(event_ts) OVER history AS valid_to, lead(op) OVER history IS NULL AS is_current
FROM chained_listing_changes
WHERE op = 'd' OR coalesce(previous_op, 'd') = 'd' OR price_after IS DISTINCT FROM expected_price
WINDOW history AS (PARTITION BY listing_id ORDER BY kafka_offset, kafka_partition)
QUALIFY op != 'd'
