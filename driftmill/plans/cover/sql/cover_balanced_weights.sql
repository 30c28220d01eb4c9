SELECT raw_id, cover_type::INT AS cover_type, count(*) OVER (PARTITION BY cover_type) AS class_rows,
    count(*) OVER () / (count(DISTINCT cover_type) OVER () * class_rows) AS weight
FROM cover_raw
WHERE regexp_full_match(cover_type, '[0-6]')
