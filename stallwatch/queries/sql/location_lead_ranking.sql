WITH rates AS (
    SELECT location, sum(views)::BIGINT AS views, sum(leads)::BIGINT AS leads,
        (2 * 10000 * sum(leads) + sum(views)) // (2 * nullif(sum(views), 0)) / 10000 AS view_to_lead_rate
    FROM mart_marketplace_funnel
    WHERE activity_date >= DATE '2025-03-25' AND location IS NOT NULL
    GROUP BY location
)
SELECT *, (rank() OVER (ORDER BY view_to_lead_rate))::INTEGER AS rate_rank FROM rates WHERE views > 0
