WITH sizes(model, row_count) AS (
    SELECT 'stg_cdc_events', count(*) FROM stg_cdc_events
    UNION ALL SELECT 'stg_listings', count(*) FROM stg_listings
    UNION ALL SELECT 'stg_sellers', count(*) FROM stg_sellers
    UNION ALL SELECT 'stg_interactions', count(*) FROM stg_interactions
    UNION ALL SELECT 'stg_risk_events', count(*) FROM stg_risk_events
    UNION ALL SELECT 'dim_listing', count(*) FROM dim_listing
    UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
    UNION ALL SELECT 'dim_category', count(*) FROM dim_category
    UNION ALL SELECT 'dim_location', count(*) FROM dim_location
    UNION ALL SELECT 'fact_listing_events', count(*) FROM fact_listing_events
    UNION ALL SELECT 'fact_listing_interactions', count(*) FROM fact_listing_interactions
    UNION ALL SELECT 'fact_risk_events', count(*) FROM fact_risk_events
    UNION ALL SELECT 'mart_seller_health', count(*) FROM mart_seller_health
    UNION ALL SELECT 'mart_listing_quality', count(*) FROM mart_listing_quality
    UNION ALL SELECT 'mart_marketplace_funnel', count(*) FROM mart_marketplace_funnel
    UNION ALL SELECT 'mart_trust_metrics', count(*) FROM mart_trust_metrics
)
SELECT model, row_count, count(test)::INTEGER AS tests_run, (count(*) FILTER (status = 'fail'))::INTEGER AS tests_failed
FROM sizes LEFT JOIN dq_report USING (model)
GROUP BY model, row_count
