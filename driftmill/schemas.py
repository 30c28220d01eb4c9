"""Source table schemas and field lists shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


# House listing fields, in table order.
LISTING_FIELDS = {
    "brokered_by": "double",
    "status": "string",
    "price": "double",
    "bed": "double",
    "bath": "double",
    "acre_lot": "double",
    "street": "double",
    "city": "string",
    "state": "string",
    "zip_code": "double",
    "house_size": "double",
    "prev_sold_date": "date",
}

# Forest-cover fields, in feed order. The last field is the label.
COVER_FIELDS = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
    "wilderness_area",
    "soil_type",
    "cover_type",
)
COVER_FEATURES = COVER_FIELDS[:-1]

# String columns of a hospital encounter, in file order.
ENCOUNTER_FIELDS = tuple("""
    encounter_id patient_nbr race gender age weight
    admission_type_id discharge_disposition_id admission_source_id time_in_hospital
    payer_code medical_specialty num_lab_procedures num_procedures num_medications
    number_outpatient number_emergency number_inpatient diag_1 diag_2 diag_3 number_diagnoses
    max_glu_serum a1cresult
    metformin repaglinide nateglinide chlorpropamide glimepiride acetohexamide glipizide glyburide
    tolbutamide pioglitazone rosiglitazone acarbose miglitol troglitazone tolazamide examide
    citoglipton insulin glyburide_metformin glipizide_metformin glimepiride_pioglitazone
    metformin_rosiglitazone metformin_pioglitazone
    med_change diabetesmed readmitted
    """.split())

# Numeric encounter features, in the order the readmission model expects.
ENCOUNTER_NUMERIC_FIELDS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
)

MEASUREMENTS = ("bill_length_mm", "bill_depth_mm", "flipper_length_mm", "body_mass_g")

LISTING_RAW_SCHEMA = (
    "listing_id bigint, batch_id bigint, group_number int, feed_day string, batch_number int, "
    "ingestion_ts timestamp, "
    + ", ".join(f"{name} {data_type}" for name, data_type in LISTING_FIELDS.items())
)
LISTING_FEED_SCHEMA = (
    "poll_id bigint, received_at timestamp, http_status int, body string"
)
COVER_RAW_SCHEMA = (
    f"raw_id bigint, {columns_ddl(COVER_FIELDS, 'string')}, "
    "created_at timestamp, batch_id string, processing_status string"
)
COVER_FEED_SCHEMA = (
    "poll_id bigint, batch_id string, received_at timestamp, body string"
)
AREA_CODES_SCHEMA = "area_text string, area_code bigint, created_at timestamp"
ENCOUNTER_FILE_SCHEMA = f"line_no bigint, {columns_ddl(ENCOUNTER_FIELDS, 'string')}"
ENCOUNTER_RAW_SCHEMA = f"{ENCOUNTER_FILE_SCHEMA}, batch_id bigint"
PENGUIN_RAW_SCHEMA = (
    f"penguin_id bigint, species string, island string, {columns_ddl(MEASUREMENTS, 'double')}, "
    "sex string, study_year int, created_at timestamp"
)
MODEL_RUNS_SCHEMA = (
    "run_id string, experiment string, model_name string, status string, batch_id string, "
    "params map<string,string>, metrics map<string,double>, tags map<string,string>, "
    "model_path string, created_at timestamp, updated_at timestamp"
)
MODEL_VERSIONS_SCHEMA = (
    "version_id bigint, model_name string, model_version bigint, run_id string, stage string, "
    "created_at timestamp"
)
HOLDOUT_SCORES_SCHEMA = (
    "score_id bigint, run_id string, actual_class int, scores array<double>, "
    "class_names array<string>, actual_value double, output_value double"
)
SCORE_REQUESTS_SCHEMA = (
    "request_id bigint, service string, model_name string, pinned_version bigint, "
    "received_at timestamp, body string"
)
SERVING_LOG_SCHEMA = (
    "log_id bigint, model_name string, model_version bigint, prediction string, "
    "confidence double, duration_s double, error_type string, logged_at timestamp, "
    "load_test_id bigint, scenario string"
)
MODEL_FILES_SCHEMA = (
    "file_id bigint, model_path string, content binary, input_names array<string>, "
    "class_names array<string>, saved_at timestamp"
)

SOURCE_SCHEMAS = {
    "listing_raw": LISTING_RAW_SCHEMA,
    "listing_feed": LISTING_FEED_SCHEMA,
    "cover_raw": COVER_RAW_SCHEMA,
    "cover_feed": COVER_FEED_SCHEMA,
    "area_codes": AREA_CODES_SCHEMA,
    "encounter_raw": ENCOUNTER_RAW_SCHEMA,
    "penguin_raw": PENGUIN_RAW_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "serving_log": SERVING_LOG_SCHEMA,
    "model_files": MODEL_FILES_SCHEMA,
    "network_files": MODEL_FILES_SCHEMA,
}
