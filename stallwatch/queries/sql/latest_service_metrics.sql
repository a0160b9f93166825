SELECT * EXCLUDE (events)
FROM (SELECT service, * EXCLUDE (service) FROM service_metrics)
QUALIFY row_number() OVER (
    PARTITION BY service
    ORDER BY ts DESC, events_per_sec DESC, lag DESC, latency_p50_ms DESC, latency_p95_ms DESC, errors DESC
) = 1
