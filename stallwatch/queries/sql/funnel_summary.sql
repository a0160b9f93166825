SELECT *, (2 * 10000 * leads + views) // (2 * nullif(views, 0)) / 10000 AS view_to_lead_rate
FROM (
    SELECT category, sum(COLUMNS(['listings_created', 'views', 'favorites', 'leads']))::BIGINT
    FROM mart_marketplace_funnel
    WHERE activity_date >= DATE '2025-03-25'
    GROUP BY category
)
