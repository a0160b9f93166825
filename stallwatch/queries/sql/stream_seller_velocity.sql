WITH entries AS (
    SELECT e.seller_id, e.created_at, e.place, min(later.place) AS gone_at
    FROM new_listings e
    LEFT JOIN new_listings later ON later.seller_id = e.seller_id AND later.place > e.place
        AND (later.listing_id = e.listing_id OR later.created_at >= e.created_at + INTERVAL 3600 SECONDS)
    GROUP BY ALL
)
SELECT kafka_partition, kafka_offset, listing_id, a.seller_id, count(*) AS recent_listings,
    count(*) >= 10 AS is_velocity
FROM new_listings a
JOIN entries e ON e.seller_id = a.seller_id AND e.place <= a.place AND coalesce(e.gone_at > a.place, true)
    AND e.created_at BETWEEN a.created_at - INTERVAL 600 SECONDS AND a.created_at
GROUP BY kafka_partition, kafka_offset, listing_id, a.seller_id
