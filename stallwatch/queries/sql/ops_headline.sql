SELECT arg_max(latency_p95_ms, (ts, latency_p95_ms)) FILTER (service = 'detector') AS latest_p95_ms,
    ifnull(sum(errors), 0)::BIGINT AS total_errors,
    ifnull((SELECT sum(mismatch) FROM latest_recon), 0)::BIGINT AS open_mismatches
FROM service_metrics
