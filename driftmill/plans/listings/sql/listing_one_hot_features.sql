WITH listings AS (
    SELECT * FROM listing_raw
    WHERE isfinite(bed) AND isfinite(bath) AND isfinite(acre_lot) AND isfinite(house_size)
), categories AS (
    SELECT listing_id, batch_id, unnest([1, 2, 3, 4]) AS block,
        unnest([status, city, state, NULL]) AS word,
        unnest([NULL, NULL, NULL, if(isnan(zip_code), NULL, zip_code)]) AS number
    FROM listings
), vocabulary AS (
    SELECT block, word, number,
        3 + row_number() OVER (ORDER BY block, word NULLS LAST, number NULLS LAST) AS position
    FROM categories
    WHERE batch_id < (SELECT max(batch_id) FROM listing_raw)
    GROUP BY block, word, number
), cells AS (
    SELECT listing_id, unnest([0, 1, 2, 3]) AS position,
        unnest([bed, bath, acre_lot, house_size]) AS entry
    FROM listings
    UNION ALL
    SELECT listing_id, position, 1
    FROM categories AS c JOIN vocabulary AS v ON c.block = v.block
        AND c.word IS NOT DISTINCT FROM v.word AND c.number IS NOT DISTINCT FROM v.number
)
SELECT listing_id, (SELECT 4 + count(*) FROM vocabulary)::INT AS vector_size,
    coalesce(list(position::INT ORDER BY position) FILTER (entry <> 0), []) AS positions,
    coalesce(list(entry ORDER BY position) FILTER (entry <> 0), []) AS entries
FROM cells
GROUP BY listing_id
