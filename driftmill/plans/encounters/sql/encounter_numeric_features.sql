SELECT line_no, outcome,
    list_transform(
        [time_in_hospital, num_lab_procedures, num_procedures, num_medications, number_outpatient,
            number_emergency, number_inpatient, number_diagnoses, admission_type_id,
            discharge_disposition_id, admission_source_id],
        lambda x: coalesce(x, 0)::DOUBLE) AS features
FROM {{encounter_clean_rows}}
WHERE outcome IS NOT NULL
