WITH counted AS (
    SELECT count(*) AS scored, count(if(status = 'REVIEW', 1, NULL)) AS review,
        count(if(status = 'WATCH', 1, NULL)) AS watch,
        count(list_position(flags, 'near_duplicate')) AS repeats
    FROM risk_events
)
SELECT scored, review, watch, (2 * 10000 * repeats + scored) // (2 * nullif(scored, 0)) / 10000 AS duplicate_rate
FROM counted
