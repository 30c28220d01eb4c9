-- Raw listings with NaN as null, and the fate of those that cleaning turns away.
SELECT *,
    CASE
        WHEN NOT coalesce(price > 0 AND bed > 0 AND house_size > 0 AND bath >= 0, false)
            THEN 'filtered'
        WHEN status IS NULL
            OR len(list_filter([bed, bath, house_size],
                lambda x: x <> floor(x) OR x > 2147483647)) > 0
            OR len(list_filter([brokered_by, street, zip_code],
                lambda x: x <> floor(x) OR x >= pow(2, 63) OR x < -pow(2, 63))) > 0
            OR try_cast(price::VARCHAR AS DECIMAL(12, 2)) IS NULL
            OR acre_lot IS NOT NULL AND try_cast(acre_lot::VARCHAR AS DECIMAL(10, 4)) IS NULL
            THEN 'rejected'
    END AS fate
FROM (
    SELECT * REPLACE (
        if(isnan(brokered_by), NULL, brokered_by) AS brokered_by,
        if(isnan(price), NULL, price) AS price,
        if(isnan(bed), NULL, bed) AS bed, if(isnan(bath), NULL, bath) AS bath,
        if(isnan(acre_lot), NULL, acre_lot) AS acre_lot, if(isnan(street), NULL, street) AS street,
        if(isnan(zip_code), NULL, zip_code) AS zip_code,
        if(isnan(house_size), NULL, house_size) AS house_size)
    FROM listing_raw
)
