SELECT layer, count(penguin_id) AS total_records,
    count(DISTINCT lower(species)) AS unique_species, count(DISTINCT lower(island)) AS unique_islands,
    avg(bill_length_mm) FILTER (isfinite(bill_length_mm)) AS avg_bill_length,
    avg(flipper_length_mm) FILTER (isfinite(flipper_length_mm)) AS avg_flipper_length,
    min(created_at) AS first_record, max(created_at) AS last_record
FROM (VALUES ('raw'), ('clean')) AS layers(layer)
LEFT JOIN (
    SELECT 'raw' AS layer, * FROM penguin_raw
    UNION ALL
    SELECT 'clean', * FROM {{measured_birds}} WHERE species IS NOT NULL
) USING (layer)
GROUP BY layer
