SELECT md5(concat_ws('|', category, subcategory)) AS category_key, *
FROM (SELECT category, subcategory FROM stg_listings GROUP BY ALL)
