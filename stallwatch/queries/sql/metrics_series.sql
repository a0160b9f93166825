WITH shown AS (SELECT * FROM service_metrics WHERE ts BETWEEN TIMESTAMP '2025-02-01' AND TIMESTAMP '2025-03-01')
SELECT ts, service, 'events_per_sec' AS metric, events_per_sec::DOUBLE AS metric_value FROM shown
UNION ALL SELECT ts, service, 'lag', lag FROM shown
UNION ALL SELECT ts, service, 'latency_p50_ms', latency_p50_ms FROM shown WHERE service = 'detector'
UNION ALL SELECT ts, service, 'latency_p95_ms', latency_p95_ms FROM shown WHERE service = 'detector'
