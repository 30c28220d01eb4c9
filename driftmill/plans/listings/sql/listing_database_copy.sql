SELECT * REPLACE (
    CASE WHEN isfinite(brokered_by) THEN brokered_by END AS brokered_by,
    CASE WHEN isfinite(price) THEN price END AS price,
    CASE WHEN isfinite(bed) THEN bed END AS bed,
    CASE WHEN isfinite(bath) THEN bath END AS bath,
    CASE WHEN isfinite(acre_lot) THEN acre_lot END AS acre_lot,
    CASE WHEN isfinite(street) THEN street END AS street,
    CASE WHEN isfinite(zip_code) THEN zip_code END AS zip_code,
    CASE WHEN isfinite(house_size) THEN house_size END AS house_size)
FROM listing_raw
