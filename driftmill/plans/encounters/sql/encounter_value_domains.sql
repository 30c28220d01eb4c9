SELECT column_name, raw_value, count(*) AS row_count
FROM (SELECT * EXCLUDE (line_no, encounter_id, patient_nbr, batch_id) FROM encounter_raw)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, raw_value
