WITH fields AS (
    SELECT *, unnest(['time_in_hospital', 'num_lab_procedures', 'num_procedures', 'num_medications',
            'number_outpatient', 'number_emergency', 'number_inpatient', 'number_diagnoses',
            'admission_type_id', 'discharge_disposition_id', 'admission_source_id',
            'race', 'gender', 'age_bucket', 'insulin', 'diag_1', 'change_med', 'diabetes_med']) AS field,
        unnest(range(18)) < 11 AS is_stay_number
    FROM {{request_objects}}
    WHERE service = 'readmission'
), findings AS (
    SELECT request_id,
        CASE WHEN content IS NULL THEN 'body:malformed'
            WHEN (content ->> field) IS NULL THEN field || ':missing'
            WHEN is_stay_number AND (number IS NULL OR number <> floor(number))
                OR field IN ('change_med', 'diabetes_med')
                    AND (content ->> field) NOT IN ('true', 'false') THEN field || ':type'
            WHEN field = 'time_in_hospital' AND number NOT BETWEEN 1 AND 14
                OR field LIKE 'num%' AND number < 0 THEN field || ':range'
        END AS violation
    FROM fields LEFT JOIN {{request_numbers}} USING (request_id, field)
)
SELECT request_id, count(violation) = 0 AS accepted,
    list_sort(list_distinct(list(violation))) AS violations
FROM findings
GROUP BY request_id
