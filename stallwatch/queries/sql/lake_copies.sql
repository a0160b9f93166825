SELECT topic, dt, count(*) AS rows_before, count(DISTINCT (kafka_partition, kafka_offset)) AS rows_after,
    rows_before - rows_after AS copies_removed
FROM raw_lake
GROUP BY topic, dt
