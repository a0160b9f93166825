SELECT s.*, category_key, location_key, price_before IS DISTINCT FROM price_after AS price_differs
FROM stg_listings s
JOIN dim_category c ON c.category IS NOT DISTINCT FROM s.category AND c.subcategory IS NOT DISTINCT FROM s.subcategory
JOIN dim_location l ON l.location IS NOT DISTINCT FROM s.location
