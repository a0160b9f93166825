WITH changes AS (
    SELECT *, try_cast(coalesce(after_json, before_json) AS JSON) AS image,
        CASE WHEN json_type(image, '$.listing_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(image ->> 'listing_id' AS BIGINT) END AS listing_id
    FROM raw_lake
    WHERE topic = 'mkt.public.listings' AND op IN ('c', 'r', 'u', 'd')
), deciding AS (
    SELECT DISTINCT ON (listing_id) * FROM changes WHERE listing_id IS NOT NULL
    ORDER BY kafka_offset DESC, kafka_partition DESC
)
SELECT * FROM listings ANTI JOIN deciding USING (listing_id)
UNION ALL
SELECT listing_id, try_cast(image ->> 'seller_id' AS BIGINT), image ->> 'category', image ->> 'subcategory',
    image ->> 'location', image ->> 'title', image ->> 'description', try_cast(image ->> 'price' AS DECIMAL(12, 2)),
    try_cast(image ->> 'image_phash' AS BIGINT),
    try_cast(image ->> 'created_at' AS TIMESTAMP), try_cast(image ->> 'updated_at' AS TIMESTAMP)
FROM deciding
WHERE op != 'd'
