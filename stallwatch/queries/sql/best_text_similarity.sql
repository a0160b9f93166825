-- Each new listing's highest exact similarity to an earlier one; null if there is none to compare with.
WITH shingled AS (
    SELECT *, regexp_extract_all(lower(replace(title || ' ' || description, 'İ', 'i̇')), '[a-z0-9]+') AS words,
        list_distinct([coalesce(array_to_string(words[n:n + 2], ' '), '')
            FOR n IN range(1, greatest(len(words) - 1, 2))])
            AS shingles
    FROM new_listings
), postings AS (
    SELECT place, listing_id, category, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), overlapping AS (
    SELECT a.place, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM postings a JOIN postings b USING (category, shingle)
    WHERE b.place < a.place AND b.listing_id != a.listing_id
    GROUP BY a.place, b.place, a.size, b.size
)
SELECT kafka_partition, kafka_offset, listing_id,
    coalesce(
        (SELECT max(similarity) FROM overlapping o WHERE o.place = a.place),
        (SELECT max(0) FROM new_listings b
            WHERE b.category = a.category AND b.place < a.place AND b.listing_id != a.listing_id)
    ) AS best
FROM new_listings a
