WITH keys(model, column_name, found) AS (
    SELECT 'fact_listing_events', 'listing_event_id', ARRAY(SELECT listing_event_id::VARCHAR FROM fact_listing_events)
    UNION ALL SELECT 'fact_listing_interactions', 'interaction_id',
        ARRAY(SELECT interaction_id::VARCHAR FROM fact_listing_interactions)
    UNION ALL SELECT 'fact_risk_events', 'risk_event_id', ARRAY(SELECT risk_event_id::VARCHAR FROM fact_risk_events)
    UNION ALL SELECT 'dim_listing', 'listing_id', ARRAY(SELECT listing_id::VARCHAR FROM dim_listing)
    UNION ALL SELECT 'dim_seller', 'seller_id', ARRAY(SELECT seller_id::VARCHAR FROM dim_seller)
    UNION ALL SELECT 'dim_category', 'category_key', ARRAY(SELECT category_key::VARCHAR FROM dim_category)
    UNION ALL SELECT 'dim_location', 'location_key', ARRAY(SELECT location_key::VARCHAR FROM dim_location)
    UNION ALL SELECT 'mart_seller_health', 'seller_id', ARRAY(SELECT seller_id::VARCHAR FROM mart_seller_health)
    UNION ALL SELECT 'mart_listing_quality', 'listing_id', ARRAY(SELECT listing_id::VARCHAR FROM mart_listing_quality)
    UNION ALL SELECT 'mart_trust_metrics', 'metric_hour', ARRAY(SELECT metric_hour::VARCHAR FROM mart_trust_metrics)
), tests(model, column_name, test, failures) AS (
    SELECT model, column_name, 'not_null', len(found) - list_count(found) FROM keys
    UNION ALL SELECT model, column_name, 'unique',
        coalesce(len([n FOR n IN map_values(list_histogram(found)) IF n > 1]), 0)
        FROM keys
    UNION ALL SELECT 'fact_listing_events', 'event_type', 'accepted_values', count(DISTINCT event_type)
        FROM fact_listing_events WHERE event_type NOT IN ('created', 'snapshot', 'updated', 'price_changed', 'deleted')
    UNION ALL SELECT 'fact_listing_interactions', 'interaction_type', 'accepted_values',
        count(DISTINCT interaction_type)
        FROM fact_listing_interactions WHERE interaction_type NOT IN ('view', 'favorite', 'lead')
    UNION ALL SELECT 'fact_risk_events', 'status', 'accepted_values', count(DISTINCT status)
        FROM fact_risk_events WHERE status NOT IN ('OK', 'WATCH', 'REVIEW')
    UNION ALL SELECT 'mart_seller_health', 'health_status', 'accepted_values', count(DISTINCT health_status)
        FROM mart_seller_health WHERE health_status NOT IN ('healthy', 'watch', 'at_risk')
    UNION ALL SELECT 'fact_listing_interactions', 'listing_id', 'relationships', count(listing_id)
        FROM fact_listing_interactions ANTI JOIN dim_listing USING (listing_id)
)
SELECT *, if(failures = 0, 'pass', if(test = 'relationships', 'warn', 'fail')) AS status FROM tests
