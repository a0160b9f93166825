-- Every value of the deliveries that were let in, unwrapped, and whether its delivery failed.
WITH sent AS (
    SELECT request_id, received_at, generate_subscripts(records, 1) - 1 AS record_index,
        unnest(records).sequence_number AS sequence_number, unnest(records).data AS content, true AS is_base64
    FROM cloud_deliveries
    UNION ALL
    SELECT request_id, received_at, 0, request_id, coalesce(nullif(body, ''), 'null'), is_base64 AND body != ''
    FROM cloud_deliveries
    WHERE records IS NULL AND token = 'demo-token'
), unwrapped AS (
    SELECT *, try_cast(if(is_base64, try(decode(from_base64(content))), content) AS JSON) AS whole,
        if(json_exists(whole, '$.schema') AND json_exists(whole, '$.payload'), json_extract(whole, '$.payload'), whole)
            AS v
    FROM sent
)
SELECT *, bool_or(coalesce(json_type(v), '') NOT IN ('OBJECT', 'NULL')) OVER (PARTITION BY request_id) AS failed
FROM unwrapped
