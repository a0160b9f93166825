WITH expected AS (
    SELECT topic, kafka_partition, unnest(range(low_offset, cutoff)) AS kafka_offset FROM archiver_cutoffs
    WHERE is_latest
), missing AS (
    SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run
    FROM expected ANTI JOIN raw_lake USING (topic, kafka_partition, kafka_offset)
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    count(*) AS missing_count
FROM missing
GROUP BY topic, kafka_partition, run
