"""Request schemas and validation for each prediction service."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    struct,
    when,
)

from driftmill.functions.text import map_values
from driftmill.ml.networks import INPUTS_COLUMN
from driftmill.operators.validation import FieldRule, validate_bodies
from driftmill.schemas import COVER_FEATURES, MEASUREMENTS, ENCOUNTER_NUMERIC_FIELDS
from driftmill.session import run_in_parallel, materialize
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse

# Statuses for requests that are rejected before scoring.
INVALID, NOT_FOUND = "invalid", "not_found"

# Inclusive bounds of request fields: degrees, shade levels, days in hospital and counts.
_BOUNDS = {
    "aspect": (0, 360),
    "slope": (0, 90),
    "hillshade_9am": (0, 255),
    "hillshade_noon": (0, 255),
    "hillshade_3pm": (0, 255),
    "time_in_hospital": (1, 14),
    **{name: (0, None) for name in ENCOUNTER_NUMERIC_FIELDS if name.startswith("num")},
}


def _integer_field(name: str) -> FieldRule:
    low, high = _BOUNDS.get(name, (None, None))
    return FieldRule(name, "whole", low=low, high=high)


REQUEST_FIELDS = {
    "listing": [
        *(
            FieldRule(name, "number")
            for name in ("bed", "bath", "acre_lot", "house_size")
        ),
        *map(FieldRule, ("status", "city", "state", "zip_code")),
    ],
    "cover": list(map(_integer_field, COVER_FEATURES)),
    "readmission": [
        *map(_integer_field, ENCOUNTER_NUMERIC_FIELDS),
        *map(FieldRule, ("race", "gender", "age_bucket", "insulin", "diag_1")),
        FieldRule("change_med", "flag"),
        FieldRule("diabetes_med", "flag"),
    ],
    "penguin": [FieldRule(name, "number") for name in MEASUREMENTS],
}
# Optional penguin request fields and their default values.
PENGUIN_OPTIONAL_FIELDS = (
    FieldRule("year", "whole", required=False),
    FieldRule("island", required=False),
    FieldRule("sex", required=False),
)
PENGUIN_DEFAULTS = {"year": 2008, "island": "Brevoke", "sex": "male"}
# Label encodings that the models expect for island and sex; any other value maps to 0.
PENGUIN_CODES = {"island": {"Kelmarsk": 1, "Tolvane": 2}, "sex": {"female": 1}}
# String fields that are one-hot encoded as model inputs.
_CATEGORICAL_FIELDS = ("status", "city", "state", "zip_code", "island", "sex")


def select_service_requests(
    requests: DataFrame, service: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one service's distinct requests: ``request_id``, ``carry`` columns and ``body``."""
    service_df = requests.where(col("service") == service)
    return service_df.select("request_id", *carry, "body").distinct()


def with_penguin_defaults(requests: DataFrame) -> DataFrame:
    """Apply defaults to optional penguin fields of validated requests and lowercase ``sex``."""
    return requests.fillna(PENGUIN_DEFAULTS).withColumn("sex", lower("sex"))


def _model_inputs(fields: Sequence[FieldRule]) -> Column:
    """Build an array of (name, value) features.

    Includes numeric fields, one-hot ``<field>_<category>`` indicators and any label encodings.
    """
    features = [
        (lit(x.name), col(x.name)) for x in fields if x.kind in ("number", "whole")
    ]
    for name in (field.name for field in fields if field.name in _CATEGORICAL_FIELDS):
        features.append((concat(lit(f"{name}_"), name), lit(1)))
        if name in PENGUIN_CODES:
            features.append(
                (lit(f"{name}_code"), map_values(name, PENGUIN_CODES[name], 0))
            )
    return array(
        *(struct(k.alias("name"), v.cast("double").alias("value")) for k, v in features)
    )


def with_model_inputs(
    requests: DataFrame, services: Collection[str] = REQUEST_FIELDS
) -> DataFrame:
    """Validate requests for ``services`` in one pass and add ``violations`` and ``inputs``.

    ``body`` is set to null for valid requests. Invalid requests keep it and have null inputs.
    """
    optional_fields = {"penguin": PENGUIN_OPTIONAL_FIELDS}
    schemas = {
        name: [*REQUEST_FIELDS[name], *optional_fields.get(name, ())]
        for name in services
    }
    rules = [
        replace(x, only_if=f"service = '{name}'")
        for name in schemas
        for x in schemas[name]
    ]
    validated_df = with_penguin_defaults(validate_bodies(requests, rules))
    service = col("service")
    inputs = (
        when(service == name, _model_inputs(fields)) for name, fields in schemas.items()
    )
    is_known_service = service.isin(*schemas)
    violations = when(is_known_service, col("violations")).otherwise(
        lit(["service:value"])
    )
    return validated_df.select(
        *requests.drop("body").columns,
        violations.alias("violations"),
        when(~(is_known_service & col("accepted")), col("body")).alias("body"),
        when(col("accepted"), coalesce(*inputs)).alias(INPUTS_COLUMN),
    )


def validate_and_store_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    service: str,
    extra_fields: Sequence[FieldRule] = (),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Validate one service's requests, write accepted and rejected tables, and return both.

    Accepted requests are stored with their typed fields, rejected ones with body and violations.
    ``extra_fields`` are also validated, and the ``carry`` columns pass through to both outputs.
    """
    fields = [*REQUEST_FIELDS[service], *extra_fields]
    validated_df = validate_bodies(
        select_service_requests(requests, service, carry), fields
    )
    checkpoint_df = materialize(
        validated_df.withColumn("body", expr("if(accepted, NULL, body)"))
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table(
            f"{service}_requests_{name}", ", ".join(map(" ".join, df.dtypes))
        )
        table.replace(df)
        return table.read()

    accepted_df = checkpoint_df.where("accepted").drop("body")
    rejected_df = checkpoint_df.where("NOT accepted").drop(
        *(field.name for field in fields)
    )
    writes = [
        partial(write_table, "accepted", accepted_df),
        partial(write_table, "rejected", rejected_df),
    ]
    return tuple(run_in_parallel(warehouse.spark, writes))


def _validation_report(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    requests = read_table(spark, data_dir, "score_requests")
    accepted_df, rejected_df = validate_and_store_requests(
        Warehouse.scratch(spark), requests, service
    )
    columns = ["request_id", "accepted", "violations"]
    return accepted_df.select(columns).union(rejected_df.select(columns))


def cover_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required-field, type and range violations for each forest-cover request."""
    return _validation_report(spark, data_dir, "cover")


def readmission_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required-field, type and range violations for each readmission request."""
    return _validation_report(spark, data_dir, "readmission")
