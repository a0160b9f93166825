WITH RECURSIVE parents AS (
    SELECT listing_id, arg_max(earlier_id, (earlier_at, earlier_id)) AS parent_id
    FROM listings LEFT JOIN photo_candidates ON later_id = listing_id AND is_match
    GROUP BY listing_id
), traced AS (
    SELECT *, listing_id AS root_id, 0::BIGINT AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, root_id, depth + 1 FROM parents p JOIN traced t ON t.listing_id = p.parent_id
)
SELECT * FROM traced
