WITH rules(table_name, column_name) AS (
    SELECT 'sellers', 'seller_type'
    UNION ALL SELECT 'listings', unnest(['seller_id', 'category', 'title', 'description', 'price', 'image_phash'])
    UNION ALL SELECT 'listing_interactions', unnest(['listing_id', 'interaction_type'])
), checks(table_name, column_name, holds) AS (
    SELECT 'sellers', 'seller_type', seller_type IN ('individual', 'agency', 'dealer') FROM sellers
    UNION ALL SELECT 'listings', 'seller_id', seller_id IN (SELECT seller_id FROM sellers) FROM listings
    UNION ALL SELECT 'listings', 'category', category IN ('property', 'car', 'classified') FROM listings
    UNION ALL SELECT 'listings', 'title', length(title) BETWEEN 3 AND 200 FROM listings
    UNION ALL SELECT 'listings', 'description', length(description) BETWEEN 3 AND 5000 FROM listings
    UNION ALL SELECT 'listings', 'price', price > 0 FROM listings
    UNION ALL SELECT 'listings', 'image_phash', coalesce(image_phash, 0) >= 0 FROM listings
    UNION ALL SELECT 'listing_interactions', 'listing_id', listing_id IN (SELECT listing_id FROM listings)
        FROM listing_interactions
    UNION ALL SELECT 'listing_interactions', 'interaction_type', interaction_type IN ('view', 'favorite', 'lead')
        FROM listing_interactions
)
SELECT table_name, column_name, count(holds) AS rows_checked, count(*) FILTER (NOT holds) AS violations
FROM rules LEFT JOIN checks USING (table_name, column_name)
GROUP BY table_name, column_name
