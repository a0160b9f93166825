SELECT kafka_partition, kafka_offset, op, try_cast(image ->> 'seller_id' AS BIGINT) AS seller_id,
    image ->> 'name' AS seller_name, image ->> 'phone' AS phone, image ->> 'seller_type' AS seller_type,
    try_cast(image ->> 'created_at' AS TIMESTAMP) AS created_at
FROM (
    SELECT DISTINCT *, try_cast(coalesce(after_json, before_json) AS JSON) AS image
    FROM raw_lake
    WHERE topic = 'mkt.public.sellers'
)
