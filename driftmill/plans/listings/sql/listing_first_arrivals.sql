SELECT listing_id, batch_id, brokered_by, status,
    count(*) OVER same AS copies, count(DISTINCT batch_id) OVER same AS batches
FROM {{listing_fates}}
WINDOW same AS (PARTITION BY street, city, state, zip_code, price, bed, bath, house_size)
QUALIFY (batch_id, listing_id) = min((batch_id, listing_id)) OVER same
