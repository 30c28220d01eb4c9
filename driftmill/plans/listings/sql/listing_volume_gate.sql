WITH figures AS (
    SELECT max(batch_id) AS batch_id,
        count(*) FILTER (batch_id = (SELECT max(batch_id) FROM listing_raw)) AS batch_rows,
        count(*) FILTER (isfinite(price) AND isfinite(bed) AND isfinite(bath)
            AND isfinite(acre_lot) AND isfinite(house_size)) AS usable_rows
    FROM listing_raw
)
SELECT *, batch_rows >= 5000 AND usable_rows >= 100 AS passed,
    CASE WHEN batch_id IS NULL THEN 'empty_table' WHEN batch_rows < 5000 THEN 'small_batch'
        WHEN usable_rows < 100 THEN 'few_usable' ELSE 'enough_rows' END AS reason
FROM figures
