SELECT request_id, record_index::INTEGER AS record_index, sequence_number, v ->> '$.op' AS op,
    CASE WHEN json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(v ->> '$.source.ts_ms' AS BIGINT) END
        AS source_ts_ms,
    nullif((v -> '$.before')::VARCHAR, 'null') AS before_json,
    nullif((v -> '$.after')::VARCHAR, 'null') AS after_json,
    received_at::DATE AS dt, hour(received_at)::INTEGER AS hour
FROM cloud_values
WHERE NOT failed AND len(json_keys(v)) > 0
