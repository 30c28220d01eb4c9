"""Streaming queries that score requests and maintain running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from driftmill.ml.bundle import repartition_for_scoring
from driftmill.ml.registry import ModelRegistry
from driftmill.operators.joins import filter_new_keys
from driftmill.operators.monitoring import version_totals
from driftmill.operators.validation import validate_bodies
from driftmill.plans.encounters.retraining import READMISSION_MODEL
from driftmill.plans.encounters.scoring import assess_risk
from driftmill.plans.serving.requests import REQUEST_FIELDS, select_service_requests
from driftmill.schemas import SCORE_REQUESTS_SCHEMA, SERVING_LOG_SCHEMA, columns_ddl
from driftmill.session import materialize
from driftmill.sources.warehouse import StoredTable, Warehouse
from driftmill.streaming.inbox import Inbox

_RESPONSE_SCHEMA = (
    "request_id bigint, prediction int, probability double, risk_level string, "
    "model_version bigint, model_stage string, violations array<string>"
)
_TOTALS_SCHEMA = (
    "model_name string, model_version bigint, predictions bigint, errors bigint, "
    "duration_count bigint, duration_sum double, last_logged_at timestamp"
)
# Maps each risk-scoring counter to the prediction value it counts.
_COUNTER_PREDICTIONS = {"high_risk": 1, "low_risk": 0, "rejected": None}


def risk_responses_table(warehouse: Warehouse) -> StoredTable:
    """Return the table with one row per processed request: its prediction or ``violations``."""
    return warehouse.table("readmission_answers", _RESPONSE_SCHEMA)


def _risk_counts_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "readmission_tallies", columns_ddl(_COUNTER_PREDICTIONS, "bigint")
    )


def start_risk_scoring(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start a streaming query that scores readmission requests with the production model.

    Requests are deduplicated by ID, however late a duplicate arrives. Replays are idempotent: each
    micro-batch writes its responses and counts under its batch ID and ignores its own output from
    an interrupted attempt.
    """
    model = ModelRegistry(warehouse).load(READMISSION_MODEL)
    responses_table = risk_responses_table(warehouse)
    counts_table = _risk_counts_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"delivery-{batch_id}"
        processed_df = responses_table.read(set(responses_table.loads()) - {load_id})
        new_df = filter_new_keys(
            select_service_requests(batch_df, "readmission"), processed_df, "request_id"
        )
        validated_df = materialize(
            validate_bodies(new_df, REQUEST_FIELDS["readmission"]).drop("body")
        )
        rejected_df = validated_df.where("NOT accepted").select(
            "request_id", "violations"
        )
        scored_df = assess_risk(
            model, repartition_for_scoring(validated_df.where("accepted"), "request_id")
        )
        responses_table.append(
            scored_df.unionByName(rejected_df, allowMissingColumns=True), load_id
        )
        count_exprs = [
            count_if(col("prediction").eqNullSafe(prediction)).alias(name)
            for name, prediction in _COUNTER_PREDICTIONS.items()
        ]
        counts_table.append(responses_table.read([load_id]).agg(*count_exprs), load_id)
        responses_table.compact(order_by="request_id")
        counts_table.compact()

    return inbox.start(
        warehouse,
        "risk_scoring",
        inbox.read(warehouse, SCORE_REQUESTS_SCHEMA),
        process_batch,
    )


def risk_counters(warehouse: Warehouse) -> DataFrame:
    """Return running counts of high-risk, low-risk and rejected requests, with overall totals."""
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNTER_PREDICTIONS)
    counts_df = _risk_counts_table(warehouse).read().agg(*sum_exprs)
    totals_df = counts_df.selectExpr(
        "*",
        "high_risk + low_risk AS accepted_requests",
        "high_risk + low_risk + rejected AS all_requests",
    )
    total_columns = ["accepted_requests", "all_requests"]
    counters_df = totals_df.unpivot(
        total_columns, list(_COUNTER_PREDICTIONS), "counter", "requests"
    )
    return counters_df.select("counter", "requests", *total_columns)


def serving_totals(warehouse: Warehouse) -> StoredTable:
    """Return the table of totals per model version last published by the serving-log stream."""
    return warehouse.table("serving_totals", _TOTALS_SCHEMA)


def start_serving_totals(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Aggregate the serving log into checkpointed totals and publish them every micro-batch.

    There is no watermark, so late events are always counted.
    """
    totals_df = version_totals(inbox.read(warehouse, SERVING_LOG_SCHEMA))
    totals_table = serving_totals(warehouse)
    return inbox.start(
        warehouse,
        "serving_totals",
        totals_df,
        lambda df, _: totals_table.replace(df),
        "complete",
    )
