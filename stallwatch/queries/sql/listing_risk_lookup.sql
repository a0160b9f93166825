SELECT listing_id, risk_score, flags, status, latency_ms, true AS from_cache FROM latest_risk_upsert
UNION ALL (
    SELECT DISTINCT ON (listing_id) listing_id, risk_score, flags, status, latency_ms, false
    FROM risk_events ANTI JOIN latest_risk_upsert USING (listing_id)
    ORDER BY processed_at DESC, risk_event_id DESC
)
