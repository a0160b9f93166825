WITH greatest_results AS (
    SELECT topic, unnest(max({
        run_at: run_at, worst: mismatch, kafka_events: kafka_events, s3_events: s3_events,
            warehouse_events: warehouse_events,
        s3_duplicates: s3_duplicates, pending_events: pending_events, mismatch: mismatch, status: status
    }))
    FROM recon_results
    GROUP BY topic
)
SELECT * EXCLUDE (worst) FROM greatest_results
