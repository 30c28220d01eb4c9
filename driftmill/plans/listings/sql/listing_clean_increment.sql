WITH kept AS (
    SELECT *, price / house_size AS per_sqft, price / bed AS per_bed,
        CASE WHEN acre_lot > 0 THEN price / acre_lot END AS per_acre
    FROM {{listing_fates}}
    WHERE fate IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, street, city, state, zip_code, price, bed, bath, house_size
        ORDER BY listing_id) = 1
)
SELECT listing_id, batch_id, group_number, feed_day, batch_number,
    brokered_by::BIGINT AS brokered_by, status, price::VARCHAR::DECIMAL(12, 2) AS price,
    bed::INT AS bed, bath::INT AS bath, acre_lot::VARCHAR::DECIMAL(10, 4) AS acre_lot,
    street::BIGINT AS street, city, state, zip_code::BIGINT::VARCHAR AS zip_code,
    house_size::INT AS house_size, prev_sold_date,
    CASE WHEN per_sqft <= 99999000 THEN per_sqft::VARCHAR::DECIMAL(12, 4) END AS price_per_sqft,
    CASE WHEN per_bed <= 99999000 THEN per_bed::VARCHAR::DECIMAL(12, 4) END AS price_per_bed,
    CASE WHEN per_acre <= 99999000 THEN per_acre::VARCHAR::DECIMAL(12, 4) END AS price_per_acre,
    ingestion_ts
FROM kept
