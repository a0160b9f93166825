WITH changes AS (
    SELECT DISTINCT kafka_partition, kafka_offset, op, source_ts_ms,
        try_cast(if(op = 'c', after_json, before_json) AS JSON) AS r,
        try_cast(r ->> 'listing_id' AS BIGINT) AS listing_id,
        try_cast(r ->> 'seller_id' AS BIGINT) AS seller_id,
        try_cast(r ->> 'image_phash' AS BIGINT) AS phash
    FROM raw_lake
    WHERE topic = 'mkt.public.listings'
        AND json_type(r, ['$.listing_id', '$.seller_id', '$.image_phash']) <@ ['BIGINT', 'UBIGINT']
)
SELECT DISTINCT ON (c.kafka_partition, c.kafka_offset)
    c.kafka_partition, c.kafka_offset, c.listing_id, c.seller_id, d.listing_id AS deleted_listing_id,
    bit_count(xor(c.phash, d.phash))::INTEGER AS distance, c.source_ts_ms - d.source_ts_ms AS gap_ms
FROM changes c JOIN changes d ON c.seller_id = d.seller_id AND c.listing_id != d.listing_id
WHERE c.op = 'c' AND d.op = 'd' AND gap_ms > 0 AND distance <= 6
ORDER BY gap_ms, d.listing_id DESC, distance
