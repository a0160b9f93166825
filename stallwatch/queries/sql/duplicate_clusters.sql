WITH RECURSIVE links(a, b) AS (
    SELECT earlier_id, later_id FROM near_duplicate_pairs
    UNION ALL
    SELECT earlier_id, later_id FROM photo_candidates WHERE is_match
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(node, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = node AND b > origin
), members AS (
    SELECT listing_id, seller_id, coalesce(min(origin), listing_id) AS cluster_id
    FROM listings LEFT JOIN reached ON node = listing_id
    GROUP BY listing_id, seller_id
)
SELECT listing_id, cluster_id, count(*) OVER cluster AS cluster_size,
    count(DISTINCT seller_id) OVER cluster AS cluster_sellers
FROM members
WINDOW cluster AS (PARTITION BY cluster_id)
