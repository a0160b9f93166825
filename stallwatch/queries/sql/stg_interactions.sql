SELECT try_cast(image ->> 'interaction_id' AS BIGINT) AS interaction_id,
    try_cast(image ->> 'listing_id' AS BIGINT) AS listing_id,
    image ->> 'interaction_type' AS interaction_type,
    try_cast(image ->> 'created_at' AS TIMESTAMP) AS created_at
FROM (
    SELECT DISTINCT *, try_cast(coalesce(after_json, before_json) AS JSON) AS image
    FROM raw_lake
    WHERE topic = 'mkt.public.listing_interactions' AND op IN ('c', 'r')
)
