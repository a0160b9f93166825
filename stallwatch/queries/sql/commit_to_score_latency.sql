SELECT source_partition, count(*) AS scored, median(latency_ms) AS p50_ms,
    percentile_cont(0.95) WITHIN GROUP (ORDER BY latency_ms) AS p95_ms
FROM risk_events
GROUP BY source_partition
