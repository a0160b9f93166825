SELECT kafka_ts_ms, kafka_partition, kafka_offset, try_cast(after_json AS JSON) AS r,
    CASE WHEN json_type(r, '$.source_partition') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(r ->> '$.source_partition' AS INTEGER) END AS source_partition,
    CASE WHEN json_type(r, '$.source_offset') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(r ->> '$.source_offset' AS BIGINT) END AS source_offset,
    CASE WHEN json_type(r, '$.listing_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(r ->> '$.listing_id' AS BIGINT) END AS listing_id,
    CASE WHEN json_type(r, '$.seller_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(r ->> '$.seller_id' AS BIGINT) END AS seller_id,
    CASE WHEN json_type(r, '$.event_ts_ms') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(r ->> '$.event_ts_ms' AS BIGINT) END AS event_ts_ms,
    CASE WHEN json_type(r, '$.latency_ms') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(r ->> '$.latency_ms' AS BIGINT) END AS latency_ms,
    CASE WHEN json_type(r, '$.risk_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (r ->> '$.risk_score')::DOUBLE END AS risk_score,
    CASE WHEN json_type(r, '$.flags') = 'ARRAY' AND json_type(r, '$.flags[*]') <@ ['VARCHAR', 'NULL']
        THEN (r -> '$.flags')::VARCHAR[] END AS flags,
    CASE WHEN json_type(r, '$.status') = 'VARCHAR' THEN r ->> '$.status' END AS status
FROM raw_lake
WHERE topic = 'risk.events'
