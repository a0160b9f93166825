WITH writes AS (
    SELECT source_partition, source_offset, listing_id, seller_id, risk_score::DOUBLE AS risk_score, flags, status,
        event_ts, latency_ms::BIGINT AS latency_ms, false AS is_new, [risk_event_id] AS turn
    FROM risk_events
    UNION ALL
    SELECT source_partition, source_offset, listing_id, seller_id, risk_score, flags, status,
        epoch_ms(event_ts_ms), latency_ms, true, [kafka_ts_ms, kafka_partition, kafka_offset]
    FROM logged_risk_records
)
SELECT DISTINCT ON (source_partition, source_offset) * EXCLUDE (turn)
FROM writes
WHERE COLUMNS(*) IS NOT NULL
ORDER BY is_new, turn
