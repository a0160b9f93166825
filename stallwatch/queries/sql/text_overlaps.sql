-- Every pair of listings of one category that has a shingle in common.
WITH postings AS (
    SELECT listing_id, seller_id, created_at, category, shingle_count AS size, unnest(shingles) AS shingle
    FROM listings JOIN listing_shingles USING (listing_id)
    WHERE word_count > 0
)
SELECT a.listing_id AS earlier_id, b.listing_id AS later_id, count(*) / (a.size + b.size - count(*)) AS similarity,
    a.seller_id = b.seller_id AS same_seller
FROM postings a JOIN postings b USING (category, shingle)
WHERE (a.created_at, a.listing_id) < (b.created_at, b.listing_id)
GROUP BY earlier_id, later_id, a.size, b.size, same_seller
