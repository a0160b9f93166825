WITH parsed AS (
    SELECT DISTINCT *, try_cast(message_value AS JSON) AS v, json_type(v, '$.source') IS NOT NULL AS is_change
    FROM topic_messages
    WHERE message_value IS NOT NULL
)
SELECT topic, kafka_partition, kafka_offset, kafka_ts_ms,
    CASE WHEN is_change THEN v ->> '$.op' END AS op,
    nullif(message_key, '') AS key_json,
    if(is_change,
        CASE WHEN json_type(v, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(v ->> '$.source.ts_ms' AS BIGINT) END,
        CASE WHEN json_type(v, '$.event_ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(v ->> '$.event_ts_ms' AS BIGINT) END
    ) AS source_ts_ms,
    CASE WHEN is_change THEN nullif((v -> '$.before')::VARCHAR, 'null') END AS before_json,
    CASE WHEN is_change THEN nullif((v -> '$.after')::VARCHAR, 'null')
        WHEN json_type(v) = 'OBJECT' THEN message_value END AS after_json,
    epoch_ms(kafka_ts_ms)::DATE AS dt,
    hour(epoch_ms(kafka_ts_ms))::INTEGER AS hour
FROM parsed
