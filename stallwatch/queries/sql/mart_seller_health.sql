WITH leads AS (
    SELECT seller_id, count(*) AS drawn FROM dim_listing JOIN fact_listing_interactions USING (listing_id)
    WHERE interaction_type = 'lead'
    GROUP BY seller_id
), stocked AS (
    SELECT s.*, count(l.seller_id) AS listings_total,
        count(*) FILTER (NOT is_deleted) AS active_listings, count(*) FILTER (is_deleted) AS deleted_listings
    FROM dim_seller s LEFT JOIN dim_listing l ON l.seller_id = s.seller_id
    GROUP BY ALL
), judged AS (
    SELECT s.*, greatest(count(r.seller_id), 1) * 10 AS best,
        count(*) FILTER (status = 'REVIEW') AS review_events, count(*) FILTER (is_seller_velocity) AS velocity_alerts,
        count(*) FILTER (is_near_duplicate OR is_duplicate_image) AS duplicate_listings,
        sum(round(risk_score * 1e9)::BIGINT) AS billionths, count(risk_score) * 1000000000 AS whole
    FROM stocked s LEFT JOIN fact_risk_events r ON r.seller_id = s.seller_id
    GROUP BY ALL
), counted AS (
    SELECT *, coalesce(drawn, 0) AS leads,
        best - 10 * review_events - best // 10 * (least(velocity_alerts, 3) + if(phone_shared_accounts > 1, 2, 0))
            AS points
    FROM judged LEFT JOIN leads USING (seller_id)
)
SELECT seller_id, seller_name, seller_type, phone_shared_accounts, listings_total, active_listings, deleted_listings,
    review_events, velocity_alerts, duplicate_listings,
    coalesce((2 * 1000 * billionths + whole) // (2 * nullif(whole, 0)) / 1000, 0) AS avg_risk_score,
    leads,
    (2 * 1000 * greatest(points, 0) + best) // (2 * nullif(best, 0)) / 1000 AS health_score,
    CASE WHEN health_score >= 0.8 THEN 'healthy' WHEN health_score >= 0.5 THEN 'watch' ELSE 'at_risk' END
        AS health_status
FROM counted
