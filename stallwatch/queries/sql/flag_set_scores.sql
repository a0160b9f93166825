-- The score and status of each of the 128 sorted sets of flags, in exact integer arithmetic.
WITH weights(bit, flag, percent) AS (
    VALUES (0, 'near_duplicate', 60), (1, 'duplicate_image', 40), (2, 'seller_velocity', 35), (3, 'price_churn', 20),
        (4, 'price_anomaly_low', 45), (5, 'price_anomaly_high', 25), (6, 'shared_phone', 25)
), exact AS (
    SELECT coalesce(list(flag ORDER BY flag) FILTER (pattern >> bit & 1 = 1), []) AS flag_set,
        100000000000000 - product(100 - percent * (pattern >> bit & 1))::BIGINT AS parts
    FROM range(128) AS patterns(pattern), weights
    GROUP BY pattern
)
SELECT flag_set,
    (parts + if(parts / 1e10 IN (5125, 5875, 6425, 7525, 7855), 0, 50000000000)) // 100000000000 / 1000 AS risk_score,
    if(risk_score >= 0.6, 'REVIEW', if(risk_score >= 0.3, 'WATCH', 'OK')) AS status
FROM exact
