SELECT listing_id, seller_id,
    count(*) OVER (PARTITION BY seller_id ORDER BY created_at RANGE INTERVAL 600 SECONDS PRECEDING) AS recent_listings,
    recent_listings >= 10 AS is_velocity
FROM listings
