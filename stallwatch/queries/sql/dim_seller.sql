WITH live AS (
    SELECT * EXCLUDE (kafka_partition, kafka_offset, op)
    FROM (SELECT DISTINCT ON (seller_id) * FROM stg_sellers ORDER BY kafka_offset DESC, kafka_partition DESC)
    WHERE op != 'd'
)
SELECT *, (SELECT count(*) FROM live o WHERE o.phone IS NOT DISTINCT FROM s.phone) AS phone_shared_accounts
FROM live s
