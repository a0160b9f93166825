WITH shingled AS (
    SELECT listing_id, regexp_extract_all(lower(replace(title || ' ' || description, 'İ', 'i̇')), '[a-z0-9]+') AS words,
        list_distinct([coalesce(array_to_string(words[n:n + 2], ' '), '')
            FOR n IN range(1, greatest(len(words) - 1, 2))])
            AS found
    FROM listings
)
SELECT listing_id, len(words)::INTEGER AS word_count, len(found)::INTEGER AS shingle_count, list_sort(found) AS shingles
FROM shingled
