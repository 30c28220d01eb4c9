WITH gaps AS (
    UNPIVOT (
        SELECT listing_id AS row_key,
            COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan')
        FROM listing_raw
    ) ON COLUMNS(* EXCLUDE row_key) INTO NAME column_name VALUE is_missing
)
SELECT column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(column_type) END AS data_type,
    count(*) FILTER (is_missing) AS missing_count, count(*) FILTER (NOT is_missing) AS present_count,
    (SELECT count(DISTINCT row_key) FROM gaps WHERE is_missing) AS rows_with_gap
FROM (DESCRIBE listing_raw) LEFT JOIN gaps USING (column_name)
GROUP BY column_name, column_type
