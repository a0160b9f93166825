WITH valid AS (
    SELECT *,
        coalesce(json_type(v, '$.before') = 'OBJECT', false) AS has_before,
        coalesce(json_type(v, '$.after') = 'OBJECT', false) AS has_after,
        CASE WHEN has_after THEN v -> '$.after' WHEN has_before THEN v -> '$.before' END AS row_json,
        CASE topic WHEN 'mkt.public.sellers' THEN '$.seller_id' WHEN 'mkt.public.listings' THEN '$.listing_id'
            ELSE '$.interaction_id' END AS id
    FROM checked_changes
    WHERE is_valid
)
SELECT topic, kafka_partition, kafka_offset, op, epoch_ms(source_ts_ms) AS event_ts, has_before, has_after,
    CASE WHEN json_type(row_json, id) IN ('BIGINT', 'UBIGINT') THEN try_cast(row_json ->> id AS BIGINT) END AS row_id,
    row_json::VARCHAR AS row_json
FROM valid
