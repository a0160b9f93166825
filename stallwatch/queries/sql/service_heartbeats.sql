WITH beats AS (
    SELECT epoch_ms(unnest(range(min(kafka_ts_ms) // 5000 * 5000, max(kafka_ts_ms) + 1, 5000))) AS window_start
    FROM topic_messages
), stored AS (
    SELECT epoch_ms(kafka_ts_ms // 5000 * 5000) AS window_start, count(message_value) AS events
    FROM (SELECT DISTINCT * FROM topic_messages)
    GROUP BY ALL
), readings AS (
    SELECT 'detector' AS service, 'risk-detector' AS consumer_group, *
    FROM beats LEFT JOIN detector_metrics USING (window_start)
    UNION ALL BY NAME
    SELECT 'archiver' AS service, 's3-archiver' AS consumer_group, * FROM beats LEFT JOIN stored USING (window_start)
)
SELECT service, window_start, coalesce(r.events, 0) AS events, coalesce(r.events, 0) / 5 AS events_per_sec,
    total_lag AS lag, latency_p50_ms, latency_p95_ms, coalesce(errors, 0) AS errors
FROM readings r ASOF LEFT JOIN consumer_lag l
    ON l.consumer_group = r.consumer_group AND window_start + INTERVAL 5 SECONDS >= taken_at
