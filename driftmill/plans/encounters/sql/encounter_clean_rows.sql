WITH readable AS MATERIALIZED (
    SELECT * FROM encounter_raw JOIN {{encounter_hash_split}} USING (line_no, encounter_id)
    WHERE len(list_filter([encounter_id, patient_nbr], lambda x: x IS NOT NULL
            AND (NOT regexp_full_match(x, ' *[+-]?[0-9]+ *') OR try_cast(x AS BIGINT) IS NULL))) = 0
        AND len(list_filter(
            [time_in_hospital, num_lab_procedures, num_procedures, num_medications,
                number_outpatient, number_emergency, number_inpatient, number_diagnoses,
                admission_type_id, discharge_disposition_id, admission_source_id],
            lambda x: x IS NOT NULL
                AND (NOT regexp_full_match(x, ' *[+-]?[0-9]+ *') OR try_cast(x AS INT) IS NULL))) = 0
)
SELECT encounter_id::BIGINT AS encounter_id, line_no, patient_nbr::BIGINT AS patient_nbr,
    coalesce(nullif(trim(race, ' '), '?'), 'Unknown') AS race,
    CASE WHEN lower(gender) IN ('male', 'm') THEN 'Male'
        WHEN lower(gender) IN ('female', 'f') THEN 'Female' ELSE 'Unknown/Invalid' END AS gender,
    replace(replace(age, '[', ''), ')', '') AS age_bucket,
    time_in_hospital::INT AS time_in_hospital, num_lab_procedures::INT AS num_lab_procedures,
    num_procedures::INT AS num_procedures, num_medications::INT AS num_medications,
    number_outpatient::INT AS number_outpatient, number_emergency::INT AS number_emergency,
    number_inpatient::INT AS number_inpatient, number_diagnoses::INT AS number_diagnoses,
    nullif(max_glu_serum, 'None') AS max_glu_serum, nullif(a1cresult, 'None') AS a1c_result, insulin,
    coalesce(lower(med_change) IN ('yes', 'true', 't', '1', 'ch'), false) AS change_med,
    coalesce(lower(diabetesmed) IN ('yes', 'true', 't', '1'), false) AS diabetes_med,
    readmitted AS readmitted_label, diag_1, diag_2, diag_3,
    coalesce(nullif(medical_specialty, '?'), 'Unknown') AS medical_specialty,
    admission_type_id::INT AS admission_type_id,
    discharge_disposition_id::INT AS discharge_disposition_id,
    admission_source_id::INT AS admission_source_id,
    CASE WHEN readmitted = '<30' THEN 1 WHEN readmitted IN ('>30', 'NO') THEN 0 END AS outcome,
    batch_id, split
FROM readable
