SELECT md5(location) AS location_key, *, 'Dubai' AS city
FROM (SELECT location FROM stg_listings GROUP BY ALL)
