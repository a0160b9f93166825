SELECT status_filter,
    (row_number() OVER (PARTITION BY status_filter ORDER BY processed_at DESC, risk_event_id DESC))::INTEGER
        AS feed_rank,
    listing_id, seller_id, risk_score::DOUBLE AS risk_score, flags, status, latency_ms::BIGINT AS latency_ms,
        processed_at
FROM risk_events JOIN (VALUES ('ALL'), ('OK'), ('WATCH'), ('REVIEW')) AS filters(status_filter)
    ON status_filter IN ('ALL', status)
QUALIFY feed_rank <= 50
