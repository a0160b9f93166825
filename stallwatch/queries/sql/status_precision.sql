SELECT old_status, status, count(*) AS events, count(upheld) AS decided,
    (2 * 10000 * count(*) FILTER (upheld) + decided) // (2 * nullif(decided, 0)) / 10000 AS upheld_rate
FROM risk_rescore LEFT JOIN review_verdicts USING (risk_event_id)
GROUP BY old_status, status
