SELECT *, (
    SELECT count(DISTINCT listing_id) FROM new_listings n
    WHERE n.seller_id = h.seller_id AND epoch_ms(kafka_ts_ms) <= TIMESTAMP '2025-04-02 12:00:00'
        AND created_at > TIMESTAMP '2025-04-02 11:50:00'
) AS live_listings_last_10m
FROM mart_seller_health h
