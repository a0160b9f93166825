SELECT a.kafka_partition, a.kafka_offset, a.listing_id, count(b.place) > 0 AS is_duplicate_image,
    min(bit_count(xor(a.image_phash, b.image_phash)))::INTEGER AS min_distance
FROM new_listings a
LEFT JOIN new_listings b ON b.place < a.place AND b.listing_id != a.listing_id
    AND bit_count(xor(a.image_phash, b.image_phash)) <= 6
    AND list_contains([xor(a.image_phash, b.image_phash) >> shift & 65535 FOR shift IN [0, 16, 32, 48]], 0)
GROUP BY a.kafka_partition, a.kafka_offset, a.listing_id
