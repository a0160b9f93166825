-- Every pair of listings whose photo hashes have a quarter in common.
WITH quarters AS (
    SELECT listing_id, created_at, image_phash, shift, image_phash >> shift & 65535 AS quarter
    FROM listings, range(0, 64, 16) AS shifts(shift)
)
SELECT DISTINCT a.listing_id AS earlier_id, a.created_at AS earlier_at, b.listing_id AS later_id,
    bit_count(xor(a.image_phash, b.image_phash)) <= 6 AS is_match
FROM quarters a JOIN quarters b USING (shift, quarter)
WHERE (a.created_at, a.listing_id) < (b.created_at, b.listing_id)
