SELECT DISTINCT ON (source_partition, source_offset)
    try_cast(image ->> 'source_partition' AS INTEGER) AS source_partition,
    try_cast(image ->> 'source_offset' AS BIGINT) AS source_offset,
    try_cast(image ->> 'listing_id' AS BIGINT) AS listing_id,
    try_cast(image ->> 'seller_id' AS BIGINT) AS seller_id,
    try_cast(image ->> 'risk_score' AS DOUBLE) AS risk_score,
    try_cast(image -> 'flags' AS VARCHAR[]) AS flags,
    image ->> 'status' AS status,
    epoch_ms(try_cast(image ->> 'event_ts_ms' AS BIGINT)) AS event_ts,
    try_cast(image ->> 'latency_ms' AS BIGINT) AS latency_ms
FROM (
    SELECT DISTINCT *, try_cast(coalesce(after_json, before_json) AS JSON) AS image
    FROM raw_lake
    WHERE topic = 'risk.events'
)
ORDER BY kafka_offset, kafka_partition
