-- Each change message once, with the typed members of its row and whether it is valid.
WITH parsed AS (
    SELECT DISTINCT *, try_cast(message_value AS JSON) AS v
    FROM topic_messages
    WHERE topic IN ('mkt.public.sellers', 'mkt.public.listings', 'mkt.public.listing_interactions')
        AND message_value IS NOT NULL
), imaged AS (
    SELECT *, coalesce(json_type(v, '$.after'), 'NULL') != 'NULL' AS after_given,
        CASE WHEN after_given THEN v -> '$.after' ELSE v -> '$.before' END AS r
    FROM parsed
), typed AS (
    SELECT *,
        CASE WHEN json_type(v, '$.op') = 'VARCHAR' THEN v ->> '$.op' END AS op,
        CASE WHEN json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(v ->> '$.source.ts_ms' AS BIGINT) END
            AS source_ts_ms,
        CASE WHEN json_type(r, '$.listing_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(r ->> '$.listing_id' AS BIGINT) END
            AS listing_id,
        CASE WHEN json_type(r, '$.seller_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(r ->> '$.seller_id' AS BIGINT) END
            AS seller_id,
        CASE WHEN json_type(r, '$.image_phash') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(r ->> '$.image_phash' AS BIGINT) END
            AS image_phash,
        CASE WHEN json_type(r, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (r ->> '$.price')::DOUBLE END AS price,
        CASE WHEN json_type(v, '$.before.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (v ->> '$.before.price')::DOUBLE END
            AS price_before,
        CASE WHEN json_type(r, '$.category') = 'VARCHAR' THEN r ->> '$.category' END AS category,
        CASE WHEN json_type(r, '$.subcategory') = 'VARCHAR' THEN r ->> '$.subcategory' END AS subcategory,
        CASE WHEN json_type(r, '$.location') = 'VARCHAR' THEN r ->> '$.location' END AS location,
        CASE WHEN json_type(r, '$.title') = 'VARCHAR' THEN r ->> '$.title' END AS title,
        CASE WHEN json_type(r, '$.description') = 'VARCHAR' THEN r ->> '$.description' END AS description,
        CASE WHEN json_type(r, '$.phone') = 'VARCHAR' THEN r ->> '$.phone' END AS phone,
        CASE WHEN regexp_matches(r ->> '$.created_at', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d')
            THEN try_cast(r ->> '$.created_at' AS TIMESTAMP) END AS created_at
    FROM imaged
)
SELECT *, coalesce(json_type(v) = 'OBJECT' AND CASE topic
    WHEN 'mkt.public.sellers' THEN NOT after_given OR seller_id || phone IS NOT NULL
    WHEN 'mkt.public.listings' THEN op IN ('c', 'r', 'u', 'd') AND (op != 'u' OR price_before IS NOT NULL)
        AND category || subcategory || location || title || description IS NOT NULL
        AND op || source_ts_ms || listing_id || seller_id || price || created_at IS NOT NULL
    ELSE true END, false) AS is_valid
FROM typed
