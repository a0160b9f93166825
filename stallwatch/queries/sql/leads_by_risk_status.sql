WITH scores AS (SELECT listing_id, processed_at, arg_max(status, risk_event_id) AS latest FROM risk_events GROUP BY ALL)
SELECT created_at::DATE AS activity_date, coalesce(latest, 'UNSCORED') AS status, count(*) AS interactions,
    count(*) FILTER (interaction_type = 'view') AS views,
    count(*) FILTER (interaction_type = 'favorite') AS favorites,
    count(*) FILTER (interaction_type = 'lead') AS leads,
    count(DISTINCT i.listing_id) AS listings
FROM listing_interactions i ASOF LEFT JOIN scores s ON s.listing_id = i.listing_id AND created_at >= processed_at
GROUP BY activity_date, status
