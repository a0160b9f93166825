WITH steps AS (
    SELECT created_at::DATE AS activity_date, category, location, true AS is_creation, NULL AS interaction_type
    FROM dim_listing
    UNION ALL
    SELECT interaction_date, category, location, false, interaction_type
    FROM fact_listing_interactions JOIN dim_listing USING (listing_id)
)
SELECT activity_date, category, location,
    count(*) FILTER (is_creation) AS listings_created,
    count(*) FILTER (interaction_type = 'view') AS views,
    count(*) FILTER (interaction_type = 'favorite') AS favorites,
    count(*) FILTER (interaction_type = 'lead') AS leads,
    (2 * 10000 * leads + views) // (2 * nullif(views, 0)) / 10000 AS view_to_lead_rate
FROM steps
GROUP BY activity_date, category, location, is_creation AND activity_date || category || location IS NULL
