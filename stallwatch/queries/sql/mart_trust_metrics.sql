-- (2 * 10^k * a + b) // (2 * b) / 10^k is a / b rounded half up to k places, in whole numbers.
WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS metric_hour, count(*) AS listings_scored,
        count(*) FILTER (status != 'OK') AS flagged, count(*) FILTER (status = 'REVIEW') AS review,
        count(*) FILTER (is_near_duplicate) AS duplicates, count(*) FILTER (is_price_anomaly) AS anomalies,
        count(*) FILTER (is_seller_velocity) AS velocity_alerts,
        count(*) FILTER (is_shared_phone) AS shared_phone_alerts,
        nullif(count(flags), 0) AS known,
        sum(round(risk_score * 1e9)::BIGINT) AS billionths, nullif(count(risk_score), 0) * 1000000000 AS whole,
        percentile_cont(0.95) WITHIN GROUP (ORDER BY latency_ms) AS p95_latency_ms
    FROM fact_risk_events
    GROUP BY metric_hour
)
SELECT metric_hour, listings_scored, flagged, review,
    (2 * 10000 * duplicates + known) // (2 * known) / 10000 AS duplicate_rate,
    (2 * 10000 * anomalies + known) // (2 * known) / 10000 AS price_anomaly_rate,
    velocity_alerts, shared_phone_alerts,
    (2 * 1000 * billionths + whole) // (2 * whole) / 1000 AS avg_risk_score,
    p95_latency_ms
FROM hours
