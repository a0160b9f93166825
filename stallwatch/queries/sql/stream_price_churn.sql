WITH RECURSIVE edits AS (
    SELECT kafka_partition, kafka_offset, kafka_ts_ms, listing_id,
        row_number() OVER (PARTITION BY listing_id ORDER BY kafka_ts_ms, kafka_partition, kafka_offset) AS place
    FROM scored_changes
    WHERE op = 'u'
), openings(listing_id, place, window_start_ms) AS (
    SELECT listing_id, place, kafka_ts_ms FROM edits WHERE place = 1
    UNION ALL
    SELECT e.listing_id, min(e.place), min(kafka_ts_ms)
    FROM openings o JOIN edits e ON e.listing_id = o.listing_id AND kafka_ts_ms >= window_start_ms + 3600000
    GROUP BY e.listing_id
)
SELECT kafka_partition, kafka_offset, e.listing_id, window_start_ms, e.place - o.place + 1 AS edit_number,
    edit_number >= 4 AS is_churn
FROM edits e ASOF JOIN openings o ON o.listing_id = e.listing_id AND e.place >= o.place
