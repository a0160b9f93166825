SELECT listing_id, count(earlier_id) AS candidates, count(*) FILTER (is_match) AS matches
FROM listings LEFT JOIN photo_candidates ON later_id = listing_id
WHERE image_phash IS NOT NULL
GROUP BY listing_id
