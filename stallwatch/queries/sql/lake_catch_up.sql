WITH stored AS (
    SELECT topic, kafka_partition, kafka_offset, true AS was_there FROM raw_lake
    UNION ALL
    SELECT m.topic, m.kafka_partition, kafka_offset, false
    FROM topic_messages m
    LEFT JOIN archiver_cutoffs c ON is_latest AND c.topic = m.topic AND c.kafka_partition = m.kafka_partition
    WHERE message_value IS NOT NULL AND coalesce(kafka_offset >= cutoff, true)
)
SELECT topic, kafka_partition,
    count(DISTINCT kafka_offset) FILTER (was_there) AS offsets_before,
    count(DISTINCT kafka_offset) AS offsets_after,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    last_offset - first_offset + 1 - offsets_after AS missing_offsets
FROM stored
GROUP BY topic, kafka_partition
