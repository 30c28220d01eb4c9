SELECT batch_id, count(*) AS received,
    count(*) FILTER (fate = 'filtered') AS filtered,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate IS NULL AND arrival > 1) AS duplicates,
    count(*) FILTER (fate IS NULL AND arrival = 1) AS kept
FROM (
    SELECT batch_id, fate, row_number() OVER (
        PARTITION BY fate, street, city, state, zip_code, price, bed, bath, house_size
        ORDER BY listing_id) AS arrival
    FROM {{listing_fates}}
)
GROUP BY batch_id
