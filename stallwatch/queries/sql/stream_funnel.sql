SELECT i.created_at::DATE AS activity_date, category, location,
    count(*) FILTER (interaction_type = 'view') AS views,
    count(*) FILTER (interaction_type = 'favorite') AS favorites,
    count(*) FILTER (interaction_type = 'lead') AS leads,
    (2 * 10000 * leads + views) // (2 * nullif(views, 0)) / 10000 AS view_to_lead_rate
FROM listing_interactions i JOIN listings USING (listing_id)
GROUP BY activity_date, category, location
