SELECT DISTINCT ON (listing_id)
    listing_id, seller_id, category_key, location_key, category, subcategory, location, title,
    ifnull(price_after, price_before) AS current_price, op = 'd' AS is_deleted, created_at, updated_at,
    (
        SELECT count(*) FROM keyed_listing_changes e
        WHERE e.listing_id IS NOT DISTINCT FROM c.listing_id AND e.op = 'u' AND e.price_differs
    ) AS price_changes,
    event_ts AS last_event_ts
FROM keyed_listing_changes c
ORDER BY kafka_offset DESC, kafka_partition DESC
