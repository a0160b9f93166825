SELECT kafka_partition, kafka_offset, op,
    try_cast(image ->> 'listing_id' AS BIGINT) AS listing_id,
    try_cast(image ->> 'seller_id' AS BIGINT) AS seller_id,
    unnest(from_json(image,
        '{"category": "VARCHAR", "subcategory": "VARCHAR", "location": "VARCHAR", "title": "VARCHAR"}')),
    try_cast(try_cast(before_json AS JSON) ->> 'price' AS DOUBLE) AS price_before,
    try_cast(try_cast(after_json AS JSON) ->> 'price' AS DOUBLE) AS price_after,
    try_cast(image ->> 'created_at' AS TIMESTAMP) AS created_at,
    try_cast(image ->> 'updated_at' AS TIMESTAMP) AS updated_at,
    epoch_ms(source_ts_ms) AS event_ts
FROM (
    SELECT DISTINCT *, try_cast(coalesce(after_json, before_json) AS JSON) AS image
    FROM raw_lake
    WHERE topic = 'mkt.public.listings'
)
