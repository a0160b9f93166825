WITH windows AS (
    SELECT epoch_ms(m.kafka_ts_ms // 5000 * 5000) AS window_start,
        count(*) FILTER (m.is_valid) AS events, count(*) FILTER (NOT m.is_valid) AS errors,
        list_sort(list(s.kafka_ts_ms - s.source_ts_ms) FILTER (s.op != 'r')) AS x,
        0.95 * (len(x) + 1) AS h, least(floor(h)::BIGINT, len(x) - 1) AS j
    FROM checked_changes m LEFT JOIN scored_changes s USING (topic, kafka_partition, kafka_offset)
    GROUP BY window_start
)
SELECT window_start, events, events / 5 AS events_per_sec, errors, list_median(x) AS latency_p50_ms,
    if(len(x) = 1, x[1], x[j] + (h - j) * (x[j + 1] - x[j]))::DOUBLE AS latency_p95_ms
FROM windows
