SELECT seller_id, count(*) AS deletes
FROM checked_changes
WHERE is_valid AND topic = 'mkt.public.listings' AND op = 'd'
GROUP BY seller_id
