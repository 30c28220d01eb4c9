WITH seen AS (
    SELECT lower(trimmed) AS folded, arg_min(trimmed, raw_id) AS spelling, min(raw_id) AS first_id,
        count(*) AS row_count
    FROM {{cover_field_values}}
    WHERE field_name = 'wilderness_area'
    GROUP BY folded
)
SELECT area_text, area_code, false AS is_new,
    CASE WHEN row_number() OVER (PARTITION BY lower(area_text) ORDER BY area_code, area_text) = 1
        THEN coalesce(row_count, 0) ELSE 0 END AS row_count
FROM area_codes LEFT JOIN seen ON folded = lower(area_text)
UNION ALL
SELECT spelling,
    (SELECT coalesce(max(area_code), -1) FROM area_codes) + row_number() OVER (ORDER BY first_id),
    true, row_count
FROM seen
WHERE folded NOT IN (SELECT lower(area_text) FROM area_codes)
