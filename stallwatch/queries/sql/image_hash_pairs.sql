WITH hashes AS (SELECT image_phash AS phash, count(*) AS uses FROM listings GROUP BY phash)
SELECT a.phash AS hash_a, b.phash AS hash_b, bit_count(xor(a.phash, b.phash))::INTEGER AS distance,
    list_contains([xor(a.phash, b.phash) >> shift & 65535 FOR shift IN [0, 16, 32, 48]], 0) AS shares_quarter,
    a.uses AS listings_a, b.uses AS listings_b
FROM hashes a JOIN hashes b ON a.phash < b.phash AND bit_count(xor(a.phash, b.phash)) <= 6
