"""Cast and normalise raw encounters, and upsert their batches into the clean table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StructType

from driftmill.functions.columns import first_matching_label
from driftmill.functions.numbers import parse_integer_strict
from driftmill.functions.text import (
    TRUTHY_VALUES,
    map_values,
    normalize_missing,
    strip_chars,
    to_flag,
)
from driftmill.operators.batching import append_increment, is_late_batch, read_increment
from driftmill.operators.cleaning import (
    dedup_by_key,
    with_numeric_features,
    with_columns_no_pushdown,
)
from driftmill.operators.joins import fits_broadcast, join_lookup
from driftmill.operators.ordering import running_sums
from driftmill.operators.profiling import group_counts
from driftmill.operators.splits import hash_split
from driftmill.schemas import ENCOUNTER_RAW_SCHEMA, ENCOUNTER_NUMERIC_FIELDS
from driftmill.session import run_in_parallel, materialize
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import KeyedTable, StoredTable, Warehouse

ENCOUNTER_CLEAN_SCHEMA = (
    "encounter_id bigint, line_no bigint, patient_nbr bigint, race string, gender string, "
    "age_bucket string, time_in_hospital int, num_lab_procedures int, num_procedures int, "
    "num_medications int, number_outpatient int, number_emergency int, number_inpatient int, "
    "number_diagnoses int, max_glu_serum string, a1c_result string, insulin string, "
    "change_med boolean, diabetes_med boolean, readmitted_label string, diag_1 string, "
    "diag_2 string, diag_3 string, medical_specialty string, admission_type_id int, "
    "discharge_disposition_id int, admission_source_id int, outcome int, batch_id bigint, "
    "split string"
)

# Canonical gender values, and the binary target per readmission label (1 = within 30 days).
GENDER_MAPPING = {"male": "Male", "m": "Male", "female": "Female", "f": "Female"}
READMISSION_LABELS = {"<30": 1, ">30": 0, "NO": 0}

_INTEGER_COLUMN_TYPES = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    **dict.fromkeys(ENCOUNTER_NUMERIC_FIELDS, "int"),
}
_BATCH_AUDIT_SCHEMA = "batch_id bigint, received bigint, rejected bigint, repeated_keys bigint, applied boolean"

log = logging.getLogger(__name__)


def clean_table(warehouse: Warehouse) -> KeyedTable:
    """Return the clean encounter table, keyed by ``encounter_id``."""
    return warehouse.keyed_table(
        "encounter_clean", ENCOUNTER_CLEAN_SCHEMA, "encounter_id"
    ).ensure()


def rejects_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table of rejected raw encounters, each with its ``reason``."""
    return warehouse.table(
        "encounter_rejects", f"{ENCOUNTER_RAW_SCHEMA}, reason string"
    )


def late_batches_table(warehouse: Warehouse) -> StoredTable:
    """Return the quarantine table for batches that arrived after a higher batch ID."""
    return warehouse.table("encounter_late", f"{ENCOUNTER_RAW_SCHEMA}, reason string")


def _with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for a missing key or invalid integer, or null for valid rows."""
    reject_conditions = {"encounter_id:missing": isnull("encounter_id")}
    for name, data_type in _INTEGER_COLUMN_TYPES.items():
        is_invalid = isnotnull(name) & isnull(parse_integer_strict(name, data_type))
        reject_conditions[f"{name}:not_{data_type}"] = is_invalid
    return with_columns_no_pushdown(
        raw, {"reason": first_matching_label(reject_conditions)}
    )


def clean_encounters(raw: DataFrame) -> DataFrame:
    """Drop invalid rows, cast integers, normalise categories and derive flags, label and split."""
    derived_columns = {
        **{
            name: col(name).try_cast(data_type)
            for name, data_type in _INTEGER_COLUMN_TYPES.items()
        },
        "race": normalize_missing(trim("race"), ["?"], "Unknown"),
        "medical_specialty": normalize_missing("medical_specialty", ["?"], "Unknown"),
        "gender": map_values(
            "gender", GENDER_MAPPING, "Unknown/Invalid", ignore_case=True
        ),
        "age_bucket": strip_chars("age", "[)"),
        "max_glu_serum": normalize_missing("max_glu_serum", ["None"]),
        "a1c_result": normalize_missing("a1cresult", ["None"]),
        "change_med": to_flag("med_change", (*TRUTHY_VALUES, "ch")),
        "diabetes_med": to_flag("diabetesmed"),
        "readmitted_label": col("readmitted"),
        "outcome": map_values("readmitted", READMISSION_LABELS),
        "split": hash_split("encounter_id"),
    }
    valid_rows = _with_reject_reason(raw).where("reason IS NULL")
    return valid_rows.withColumns(derived_columns).select(
        StructType.fromDDL(ENCOUNTER_CLEAN_SCHEMA).names
    )


def _key_counts(raw: DataFrame) -> DataFrame:
    """Count rows per batch and integer ``key`` as ``copies``. Rejected rows get a null key."""
    key = when(isnull("reason"), col("encounter_id").try_cast("bigint"))
    return group_counts(
        _with_reject_reason(raw), ["batch_id", key.alias("key")], "copies"
    )


def _validate_batches(key_counts: DataFrame) -> DataFrame:
    """Aggregate counts per batch and mark batches without duplicate keys as ``applied``.

    A duplicate key rejects the whole batch because there is no way to tell which row is correct.
    """
    batch_stats = key_counts.groupBy("batch_id").agg(
        F.sum("copies").alias("received"),
        expr("sum(if(key IS NULL, copies, 0)) AS rejected"),
        expr("count_if(key IS NOT NULL AND copies > 1) AS repeated_keys"),
    )
    return batch_stats.withColumn("applied", col("repeated_keys") == 0)


def upsert_new_batches(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert unprocessed batches into the clean table, ignoring rows without a ``batch_id``.

    Equivalent to merging the batches sequentially in ascending order, but writes only their rows,
    in a single atomic upsert. Every batch, applied or rejected, is then recorded in
    ``encounter_batches``.
    """
    target_table = clean_table(warehouse)
    audit_table = warehouse.table("encounter_batches", _BATCH_AUDIT_SCHEMA)
    pending, _ = read_increment(raw.where("batch_id IS NOT NULL"), audit_table)
    batch_stats = materialize(_validate_batches(_key_counts(pending)))
    batch_count, applied_count = batch_stats.agg(
        count("*"), count_if("applied")
    ).first()
    if not batch_count:
        return
    if applied_count < batch_count:
        log.warning(
            "refusing %d batches of stays that repeat a key",
            batch_count - applied_count,
        )
    batch_status = batch_stats.select("batch_id", "applied")
    rows_with_status = join_lookup(
        pending,
        batch_status,
        ["batch_id"],
        "inner",
        ["line_no"],
        fits_broadcast(batch_stats),
    )
    reason = expr("coalesce(reason, if(applied, NULL, 'batch:repeated_key'))")
    rejected = (
        _with_reject_reason(rows_with_status)
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
    )
    latest_encounters = dedup_by_key(
        clean_encounters(rows_with_status.where("applied")),
        ["encounter_id"],
        ["batch_id"],
        "last",
    )
    writes = [lambda: append_increment(rejects_table(warehouse), rejected)]
    if applied_count:
        writes.append(lambda: target_table.upsert(latest_encounters))
    run_in_parallel(warehouse.spark, writes)
    append_increment(audit_table, batch_stats)


def upsert_delivered_batch(
    warehouse: Warehouse, encounters: DataFrame, batch_id: int
) -> None:
    """Upsert one batch, or quarantine it if out of order so it cannot overwrite newer rows."""
    if is_late_batch(
        batch_id, warehouse.table("encounter_batches", _BATCH_AUDIT_SCHEMA)
    ):
        log.warning("batch %d of stays came too late", batch_id)
        late_batches_table(warehouse).append(
            encounters.withColumn("reason", lit("batch:late")), str(batch_id)
        )
    else:
        upsert_new_batches(warehouse, encounters)


def encounter_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid encounters as typed rows and quarantine the rest with a rejection reason."""
    raw = read_table(spark, data_dir, "encounter_raw")
    rejects_table(Warehouse.scratch(spark)).replace(
        _with_reject_reason(raw).where("reason IS NOT NULL")
    )
    return clean_encounters(raw)


def encounter_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric features for labelled encounters, excluding IDs and flags. Nulls become 0."""
    encounters = clean_encounters(read_table(spark, data_dir, "encounter_raw"))
    id_columns = ("encounter_id", "line_no", "patient_nbr", "batch_id")
    feature_matrix = with_numeric_features(
        encounters.where("outcome IS NOT NULL"), exclude=(*id_columns, "outcome")
    )
    return feature_matrix.select("line_no", "outcome", "features")


def encounter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and return the clean table, with the latest row per encounter."""
    warehouse = Warehouse.scratch(spark)
    upsert_new_batches(warehouse, read_table(spark, data_dir, "encounter_raw"))
    return clean_table(warehouse).read()


def encounter_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each batch would reject, insert and update, starting from an empty table."""
    batched_rows = read_table(spark, data_dir, "encounter_raw").where(
        "batch_id IS NOT NULL"
    )
    key_counts = materialize(_key_counts(batched_rows))
    batch_stats = materialize(_validate_batches(key_counts))
    applied_batches = batch_stats.where("applied").select("batch_id")
    upserted_keys = join_lookup(
        key_counts.dropna(),
        applied_batches,
        ["batch_id"],
        "inner",
        ["key"],
        fits_broadcast(applied_batches),
    )
    first_batch_per_key = upserted_keys.groupBy("key").agg(
        F.min("batch_id").alias("batch_id")
    )
    audit = (
        batch_stats.join(
            group_counts(first_batch_per_key, ["batch_id"], "inserted"),
            "batch_id",
            "left",
        )
        .fillna({"inserted": 0})
        .withColumn("replaced", expr("if(applied, received - rejected - inserted, 0)"))
    )
    return running_sums(audit, ["batch_id"], {"table_rows": "inserted"})
