WITH timed AS (
    SELECT l.listing_id, l.created_at,
        coalesce(list(i.created_at) FILTER (interaction_type = 'view'), []) AS viewed,
        count(*) FILTER (interaction_type = 'lead') AS leads,
        min(i.created_at) FILTER (interaction_type = 'lead') AS first_lead_at
    FROM listings l LEFT JOIN listing_interactions i ON i.listing_id = l.listing_id AND i.created_at >= l.created_at
    GROUP BY l.listing_id, l.created_at
)
SELECT listing_id, len(viewed) AS views, leads, list_min(viewed) AS first_view_at, first_lead_at,
    (epoch_us(first_lead_at) - epoch_us(created_at)) // 1000000 AS seconds_to_first_lead,
    if(leads > 0, len([moment FOR moment IN viewed IF moment < first_lead_at]), NULL) AS views_before_first_lead
FROM timed
