SELECT *
FROM checked_changes
WHERE is_valid AND topic = 'mkt.public.listings' AND (op IN ('c', 'r') OR op = 'u' AND price != price_before)
