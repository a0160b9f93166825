WITH held AS (
    SELECT topic, kafka_partition, kafka_offset, true AS is_held FROM topic_messages WHERE message_value IS NOT NULL
    UNION
    SELECT topic, kafka_partition, kafka_offset, true FROM lake_increment
), lost AS (
    SELECT *, unnest(range(first_offset, last_offset + 1)) AS kafka_offset FROM lake_missing_ranges
), marked AS (
    SELECT *, lag(is_held, 1, true) OVER (PARTITION BY topic, kafka_partition, first_offset ORDER BY kafka_offset)
        AS follows_held
    FROM lost LEFT JOIN held USING (topic, kafka_partition, kafka_offset)
)
SELECT topic, kafka_partition, first_offset, last_offset, count(is_held) AS restored,
    count(*) FILTER (is_held IS NULL) AS still_missing,
    count(*) FILTER (is_held IS NULL AND follows_held) AS ranges_left
FROM marked
GROUP BY ALL
