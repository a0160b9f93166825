WITH priced AS (
    SELECT listing_id, seller_id, price,
        CASE WHEN category = 'property' THEN median_price::DOUBLE
            WHEN count(*) OVER history >= 20 THEN median(price::DOUBLE) OVER history END AS usual
    FROM listings LEFT JOIN benchmark_prices USING (category, location)
    WINDOW history AS (
        PARTITION BY category, subcategory ORDER BY created_at, listing_id ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING
    )
), checked AS (
    SELECT listing_id, seller_id, [
        if(listing_id IN (SELECT later_id FROM near_duplicate_pairs), 'near_duplicate', NULL),
        if(listing_id IN (SELECT later_id FROM photo_candidates WHERE is_match), 'duplicate_image', NULL),
        if(listing_id IN (SELECT listing_id FROM seller_velocity_backfill WHERE is_velocity), 'seller_velocity', NULL),
        CASE WHEN price / nullif(usual, 0) < 0.4 THEN 'price_anomaly_low'
            WHEN price / nullif(usual, 0) > 3.0 THEN 'price_anomaly_high' END,
        if(seller_id IN (SELECT seller_id FROM sellers WHERE phone != ''
            QUALIFY count(*) OVER (PARTITION BY phone) > 1),
            'shared_phone', NULL)
    ] AS findings
    FROM priced
), flagged AS (
    SELECT listing_id, seller_id, [flag FOR flag IN findings IF flag IS NOT NULL] AS flags FROM checked
)
SELECT flagged.*, risk_score, status FROM flagged JOIN flag_set_scores ON flag_set = list_sort(flags)
