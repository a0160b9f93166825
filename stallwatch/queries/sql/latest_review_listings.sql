SELECT feed_rank AS queue_rank, listing_id, seller_id, risk_score,
    coalesce(list_aggregate(flags, 'string_agg', ', '), '') AS flags, latency_ms, processed_at
FROM recent_risk_events
WHERE status_filter = 'REVIEW' AND feed_rank <= 20
