SELECT category, location, count(*) AS listing_count,
    median(price::DECIMAL(14, 3))::DECIMAL(12, 2) AS median_price, any_value(b.median_price) AS old_median_price
FROM listings LEFT JOIN benchmark_prices b USING (category, location)
GROUP BY category, location
