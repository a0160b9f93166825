WITH noticed AS (
    SELECT listing_id, max(created_at) AS last_interaction_at,
        count(*) FILTER (interaction_type = 'view' AND created_at >= TIMESTAMP '2025-03-25') AS recent_views,
        count(*) FILTER (interaction_type = 'lead' AND created_at >= TIMESTAMP '2025-03-25') AS recent_leads
    FROM fact_listing_interactions
    GROUP BY listing_id
), gathered AS (
    SELECT l.*,
        (
            SELECT r FROM fact_risk_events r WHERE r.listing_id = l.listing_id AND r.event_ts IS NOT NULL
            ORDER BY r.event_ts DESC, r.risk_event_id DESC LIMIT 1
        ) AS newest
    FROM dim_listing l
    WHERE is_deleted = false
)
SELECT listing_id, seller_id, category, subcategory, location, current_price, created_at, updated_at, price_changes,
    DATE '2025-04-01' - created_at::DATE AS days_since_created,
    DATE '2025-04-01' - updated_at::DATE AS days_since_update,
    coalesce(recent_views, 0) AS views_7d,
    coalesce(recent_leads, 0) AS leads_7d,
    last_interaction_at,
    newest.risk_score AS latest_risk_score,
    ifnull(newest.status, 'UNSCORED') AS risk_status,
    days_since_update > 21 AND recent_views < 3 AS is_stale,
    if(risk_status = 'REVIEW', 'poor', if(is_stale, 'stale', if(leads_7d > 0, 'good', 'ok'))) AS quality_band
FROM gathered LEFT JOIN noticed USING (listing_id)
