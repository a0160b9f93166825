WITH priced AS (
    SELECT c.*, after_json::JSON AS r, median_price::DOUBLE AS usual,
        CASE WHEN json_type(r, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (r ->> '$.price')::DOUBLE END AS price,
        CASE WHEN price / nullif(usual, 0) < 0.4 THEN 'price_anomaly_low'
            WHEN price / nullif(usual, 0) > 3.0 THEN 'price_anomaly_high' END AS flag
    FROM cloud_changes c
    JOIN benchmark_prices b ON b.category = (after_json ->> 'category') AND b.location = (after_json ->> 'location')
    WHERE op IN ('c', 'u') AND b.category = 'property'
)
SELECT request_id, record_index, sequence_number,
    CASE WHEN json_type(r, '$.listing_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(r ->> '$.listing_id' AS BIGINT) END
        AS listing_id,
    CASE WHEN json_type(r, '$.seller_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(r ->> '$.seller_id' AS BIGINT) END
        AS seller_id,
    if(flag = 'price_anomaly_low', 0.45, 0.25)::DOUBLE AS risk_score, [flag] AS flags,
    if(flag = 'price_anomaly_low', 'WATCH', 'OK') AS status
FROM priced
WHERE flag IS NOT NULL
