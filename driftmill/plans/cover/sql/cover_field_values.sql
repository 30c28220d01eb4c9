-- Each present value of a cover field: trimmed, and read as a number where it is one.
SELECT *, trunc(CASE
    WHEN field_name = 'wilderness_area' THEN NULL
    WHEN field_name = 'soil_type' AND regexp_matches(trimmed, '[Cc][0-9]')
        THEN regexp_extract(trimmed, '[Cc]([0-9]+)', 1)::DOUBLE
    WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN trimmed::DOUBLE
END) AS number
FROM (
    SELECT *, regexp_replace(raw_value, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed
    FROM (
        UNPIVOT (SELECT * EXCLUDE (created_at, processing_status) FROM cover_raw)
        ON COLUMNS(* EXCLUDE (raw_id, batch_id)) INTO NAME field_name VALUE raw_value
    )
)
WHERE lower(trimmed) NOT IN ('', 'nan', 'null', 'none')
