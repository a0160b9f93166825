WITH RECURSIVE owners AS (
    SELECT listing_id, seller_id FROM listings SEMI JOIN sellers USING (seller_id)
), links(a, b) AS (
    SELECT x.seller_id, y.seller_id FROM sellers x JOIN sellers y USING (phone)
    WHERE phone != '' AND x.seller_id < y.seller_id
    UNION ALL
    SELECT x.seller_id, y.seller_id
    FROM near_duplicate_pairs JOIN owners x ON x.listing_id = earlier_id JOIN owners y ON y.listing_id = later_id
    WHERE NOT same_seller
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(node, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = node AND b > origin
), members AS (
    SELECT seller_id, phone, min(origin) AS ring_id,
        (SELECT count(*) FROM owners o WHERE o.seller_id = s.seller_id) AS owned
    FROM sellers s JOIN reached ON node = seller_id
    GROUP BY seller_id, phone
)
SELECT seller_id, ring_id, count(*) OVER ring AS ring_size, count(DISTINCT phone) OVER ring AS ring_phones,
    (sum(owned) OVER ring)::BIGINT AS ring_listings
FROM members
WINDOW ring AS (PARTITION BY ring_id)
