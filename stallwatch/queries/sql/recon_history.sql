WITH partitions AS (
    SELECT taken_at, c.topic, cutoff - low_offset AS expected, high_offset - cutoff AS pending,
        count(DISTINCT kafka_offset) AS found, count(kafka_offset) AS stored
    FROM archiver_cutoffs c
    LEFT JOIN raw_lake l ON l.topic = c.topic AND l.kafka_partition = c.kafka_partition
        AND kafka_offset BETWEEN low_offset AND cutoff - 1
    GROUP BY taken_at, c.topic, c.kafka_partition, expected, pending
)
SELECT taken_at, topic, sum(expected)::BIGINT AS kafka_events, sum(found)::BIGINT AS s3_events,
    sum(stored - found)::BIGINT AS s3_duplicates, sum(pending)::BIGINT AS pending_events,
    kafka_events - s3_events AS missing_events, if(missing_events = 0, 'OK', 'MISMATCH') AS status
FROM partitions
GROUP BY taken_at, topic
