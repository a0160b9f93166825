WITH profiles AS (
    SELECT * FROM checked_changes WHERE is_valid AND topic = 'mkt.public.sellers' AND after_given
), phoned AS (
    SELECT kafka_partition, kafka_offset, kafka_ts_ms, listing_id, seller_id, (
        SELECT arg_max(p.phone, (p.kafka_ts_ms, p.kafka_partition, p.kafka_offset)) FROM profiles p
        WHERE p.seller_id = e.seller_id AND p.kafka_ts_ms <= e.kafka_ts_ms
    ) AS phone
    FROM scored_changes e
), counted AS (
    SELECT * EXCLUDE (kafka_ts_ms),
        (SELECT count(DISTINCT p.seller_id) FROM profiles p WHERE p.phone = e.phone AND p.kafka_ts_ms <= e.kafka_ts_ms)
            AS accounts
    FROM phoned e
)
SELECT *, accounts > 1 AND phone != '' AS is_shared_phone FROM counted
