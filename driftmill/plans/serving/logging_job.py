"""Monitoring job: score requests, log responses, aggregate counters and delete expired records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftmill.ml.networks import get_latest_files
from driftmill.ml.registry import ModelRegistry
from driftmill.operators.batching import apply_retention, select_older_half
from driftmill.operators.joins import filter_new_keys
from driftmill.operators.monitoring import call_counters
from driftmill.plans.registry.upkeep import CLEANUP_TIME, RETENTION_DAYS
from driftmill.plans.serving.log import append_to_log, to_log_records, serving_log
from driftmill.plans.serving.requests import INVALID
from driftmill.plans.serving.routing import score_by_registry
from driftmill.session import materialize
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse

_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp, model_name string, model_version bigint, "
    "status string, predicted_value double, prediction string, confidence double"
)
_INVALID_REQUEST_SCHEMA = (
    "request_id bigint, service string, violations array<string>, body string"
)
_COUNTER_KEYS = ("counter", "model_name", "model_version", "label")
_COUNTERS_SCHEMA = "counter string, model_name string, model_version bigint, label string, total bigint"


class MonitoringJob:
    """Scores and logs requests, updates counters and applies retention.

    Each request is processed once, even if it is resubmitted. Requests are deduplicated against
    the stored responses, because log records expire.
    """

    def __init__(self, warehouse: Warehouse, networks: DataFrame) -> None:
        self.warehouse = warehouse
        self.networks = networks
        self.registry = ModelRegistry(warehouse)
        self.log = serving_log(warehouse)
        self.answers = warehouse.table("routed_answers", _RESPONSE_SCHEMA)
        self.invalid = warehouse.table(
            "routed_requests_rejected", _INVALID_REQUEST_SCHEMA
        )
        self.counters = warehouse.table("serving_counters", _COUNTERS_SCHEMA)

    def run(
        self,
        requests: DataFrame,
        now: datetime | None = None,
        days_to_keep: int = RETENTION_DAYS,
    ) -> DataFrame:
        """Process new requests and return the serving log's counters.

        If ``now`` is given, retention is applied to the log after the counters are computed.
        """
        self._log_last_answers()
        self._score(requests)
        self._log_last_answers()
        self.counters.replace(call_counters(self.log.read()))
        if now is not None:
            self.log.replace(
                apply_retention(self.log.read(), "logged_at", days_to_keep, now)
            )
        self.answers.compact(order_by="request_id")
        self.invalid.compact()
        return self.counters.read()

    def _score(self, requests: DataFrame) -> None:
        load_id = f"requests-{len(self.answers.loads()) + 1}"
        new_requests_df = filter_new_keys(requests, self.answers.read(), "request_id")
        if not new_requests_df.isEmpty():
            registry_dfs = self.registry.versions.read(), self.registry.runs.read()
            responses_df = materialize(
                score_by_registry(new_requests_df, *registry_dfs, self.networks)
            )
            self.invalid.append(responses_df.where(col("status") == INVALID), load_id)
            self.answers.append(responses_df, load_id)

    def _log_last_answers(self) -> None:
        for load_id in self.answers.loads()[-1:]:
            append_to_log(self.warehouse, self.answers.read([load_id]), load_id)


def scoring_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log all requests over two runs, and return the serving log's counters.

    Each counter reports its ``total``, the number of records ``added`` by the runs, and the number
    ``retained`` after retention is applied.
    """
    warehouse = Warehouse.scratch(
        spark, data_dir, "model_runs", "model_versions", "serving_log"
    )
    job = MonitoringJob(
        warehouse, get_latest_files(read_table(spark, data_dir, "model_files"))
    )
    requests_df = read_table(spark, data_dir, "score_requests")
    job.run(select_older_half(requests_df, "request_id"))
    totals_df = job.run(requests_df, CLEANUP_TIME).selectExpr(
        "*", "0L AS added", "0L AS retained"
    )
    added_df = call_counters(to_log_records(job.answers.read())).selectExpr(
        *_COUNTER_KEYS, "0", "total", "0"
    )
    retained_df = call_counters(job.log.read()).selectExpr(
        *_COUNTER_KEYS, "0", "0", "total"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("total", "added", "retained"))
    return (
        totals_df.union(added_df)
        .union(retained_df)
        .groupBy(*_COUNTER_KEYS)
        .agg(*sum_exprs)
    )
