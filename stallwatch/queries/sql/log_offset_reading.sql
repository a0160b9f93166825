WITH extents AS (
    SELECT topic, kafka_partition, min(kafka_offset) AS low_offset, max(kafka_offset) + 1 AS high_offset
    FROM topic_messages
    GROUP BY ALL
), readers AS (
    SELECT 's3-archiver' AS consumer_group, * FROM extents WHERE topic LIKE 'mkt.public.%' OR topic = 'risk.events'
    UNION ALL
    SELECT 'risk-detector', * FROM extents WHERE topic LIKE 'mkt.public.%'
), commits AS (
    SELECT consumer_group, topic, kafka_partition, committed_offset AS last_commit FROM offset_snapshots
    QUALIFY taken_at = max(taken_at) OVER (PARTITION BY consumer_group)
), placed AS (
    SELECT *, greatest(last_commit, low_offset) AS committed_offset
    FROM readers LEFT JOIN commits USING (consumer_group, topic, kafka_partition)
)
SELECT consumer_group, topic, kafka_partition, low_offset, committed_offset, high_offset,
    high_offset - committed_offset AS pending_events,
    epoch_ms(min(kafka_ts_ms) FILTER (kafka_offset >= committed_offset)) AS oldest_pending_ts
FROM placed JOIN topic_messages USING (topic, kafka_partition)
GROUP BY ALL
