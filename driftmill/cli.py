"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from driftmill.ml.networks import get_latest_files, read_onnx_models
from driftmill.ml.registry import ModelRegistry
from driftmill.operators.batching import BATCH_SIZE
from driftmill.operators.splits import SEED
from driftmill.operators.versions import PRODUCTION, SERVABLE_STAGES
from driftmill.plans import discover_queries
from driftmill.plans.cover.loading import load_cover_feed, reports_table
from driftmill.plans.cover.retraining import CoverJob
from driftmill.plans.cover.scoring import score_cover_requests
from driftmill.plans.encounters.batches import ensure_batch_column, seed_encounters
from driftmill.plans.encounters.retraining import ReadmissionJob
from driftmill.plans.encounters.scoring import score_risk_requests
from driftmill.plans.listings.retraining import PriceJob
from driftmill.plans.listings.scoring import score_price_requests
from driftmill.plans.penguins.refresh import RefreshJob
from driftmill.plans.penguins.scoring import (
    ORDINAL_INPUTS,
    score_with_networks,
    score_with_saved_models,
)
from driftmill.plans.penguins.serving import (
    score_with_production_models,
    serve_registered_model,
)
from driftmill.plans.penguins.sweep import PENGUIN_MODEL, run_sweep
from driftmill.plans.registry.audit import audit_models
from driftmill.plans.registry.upkeep import (
    RETENTION_DAYS,
    delete_expired,
    delete_failed_runs,
)
from driftmill.plans.serving.logging_job import MonitoringJob
from driftmill.plans.serving.monitoring import write_load_test_report
from driftmill.plans.serving.routing import score_by_registry
from driftmill.session import WORKSTATION_SETTINGS, build_session
from driftmill.sources.files import Files
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse
from driftmill.streaming import ingest, serving
from driftmill.streaming.inbox import Inbox

# The source tables whose rows a warehouse starts from, where they exist.
_INCREMENTAL_TABLES = (
    "listing_raw",
    "area_codes",
    "encounter_raw",
    "model_runs",
    "model_versions",
    "holdout_scores",
    "serving_log",
)
_SERVICES = {
    "listing": score_price_requests,
    "cover": score_cover_requests,
    "readmission": score_risk_requests,
    "penguin": score_with_saved_models,
    "penguin-production": score_with_production_models,
}
_STREAMS = {
    "listing": lambda warehouse, inbox: ingest.start_listing_retraining(
        PriceJob(warehouse), inbox
    ),
    "cover": ingest.start_cover_ingest,
    "encounter": ingest.start_encounter_upsert,
    "readmission": serving.start_risk_scoring,
    "serving-log": serving.start_serving_totals,
}


@dataclass
class Commands:
    """What each subcommand does. A method's docstring is its help text."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        """The given warehouse, which continues the source tables."""
        return self._continuing(_INCREMENTAL_TABLES)

    def _continuing(self, tables: Sequence[str]) -> Warehouse:
        if self.args.warehouse is None:
            raise SystemExit("this command needs --warehouse")
        opening = {name: self._table(name) for name in tables if self._has_table(name)}
        return Warehouse(self.spark, self.args.warehouse, opening)

    def _has_table(self, name: str) -> bool:
        tables = self.args.tables
        return tables is not None and Files(self.spark).exists(
            f"{tables}/{name}.parquet"
        )

    def _table(self, name: str) -> DataFrame:
        if not self._has_table(name):
            raise SystemExit(f"this command needs --tables, with {name}.parquet in it")
        return read_table(self.spark, self.args.tables, name)

    def _networks(self, table: str, inputs: Sequence[str] = ()) -> DataFrame:
        if self.args.folder is None:
            return get_latest_files(self._table(table))
        return read_onnx_models(self.spark, self.args.folder, inputs)

    def query(self) -> DataFrame:
        """run one named query over the source tables"""
        if self.args.tables is None:
            raise SystemExit("this command needs --tables")
        return discover_queries()[self.args.name](self.spark, self.args.tables)

    def listing_job(self) -> DataFrame:
        """land and clean the listing feed, and retrain the price model if it has drifted"""
        return PriceJob(self.warehouse).run(self._table("listing_feed"))

    def cover_job(self) -> DataFrame:
        """collect the forest feed, and retrain the cover model if it has grown enough"""
        return CoverJob(self.warehouse).run(self._table("cover_feed"))

    def cover_load(self) -> DataFrame:
        """load the forest feed on top of the raw cells so far, and show each poll's counts"""
        warehouse = self._continuing(["cover_raw", "area_codes"])
        load_cover_feed(warehouse, self._table("cover_feed"))
        return reports_table(warehouse).read()

    def cover_train(self) -> DataFrame:
        """train and publish a cover model from a CSV, or from the feed if there is none"""
        job = CoverJob(
            self.warehouse, test_share=self.args.test_share, seed=self.args.seed
        )
        feed = self._table("cover_feed") if self._has_table("cover_feed") else None
        return job.train_and_publish(
            self.args.source, feed, self.args.stage, self.args.line_breaks
        )

    def encounter_seed(self) -> None:
        """load the raw stays from a CSV, unless there are some already"""
        was_loaded = seed_encounters(
            self.warehouse, self.args.source, self.args.line_breaks
        )
        print("loaded" if was_loaded else "skipped")
        ensure_batch_column(self.warehouse)

    def readmission_job(self) -> DataFrame:
        """load the next batch of stays, retrain, and promote the most accurate run"""
        return ReadmissionJob(self.warehouse, self.args.batch_size).run()

    def penguin_refresh(self) -> DataFrame:
        """reload the birds from a CSV or the source table, train three models and audit them"""
        job = RefreshJob(self.warehouse)
        if self.args.source:
            return job.run_from_csv(self.args.source, self.args.line_breaks)
        return job.run(self._table("penguin_raw"))

    def penguin_sweep(self) -> DataFrame:
        """try 25 model settings on the birds and promote the best"""
        return run_sweep(self.warehouse, self._table("penguin_raw"))

    def score(self) -> DataFrame:
        """answer one service's requests with its stored model"""
        return _SERVICES[self.args.service](
            self.warehouse, self._table("score_requests")
        )

    def serve(self) -> DataFrame:
        """answer the penguin requests with the versions of one registered model, and log them"""
        requests = self._table("score_requests")
        return serve_registered_model(
            self.warehouse, requests, self.args.model, self.args.occasion
        )

    def score_networks(self) -> DataFrame:
        """answer the penguin requests with every ONNX network that loads"""
        networks = self._networks("network_files", ORDINAL_INPUTS)
        return score_with_networks(
            self.warehouse, self._table("score_requests"), networks
        )

    def score_routed(self) -> DataFrame:
        """answer every request with the ONNX file of its own registry version"""
        registry = ModelRegistry(self.warehouse)
        requests = self._table("score_requests")
        networks = self._networks("model_files")
        return score_by_registry(
            requests, registry.versions.read(), registry.runs.read(), networks
        )

    def monitor(self) -> DataFrame:
        """answer new requests by their versions, log and count them, and expire old records"""
        job = MonitoringJob(self.warehouse, self._networks("model_files"))
        now = self.args.now
        requests = self._table("score_requests")
        return job.run(requests, now or datetime.now(UTC), self.args.days_to_keep)

    def audit_models(self) -> DataFrame:
        """load and probe the saved model of every registered version"""
        return audit_models(self.warehouse, self._table("model_files"))

    def load_test_report(self) -> DataFrame:
        """summarise the load tests in the serving log"""
        return write_load_test_report(self.warehouse, self._table("serving_log"))

    def cleanup(self) -> None:
        """delete old serving records, and training runs that are twice as old"""
        delete_expired(
            self.warehouse, self.args.now or datetime.now(UTC), self.args.days_to_keep
        )

    def delete_failed_runs(self) -> None:
        """delete failed runs together with their versions and scores"""
        delete_failed_runs(self.warehouse)

    def stream(self) -> None:
        """process the deliveries in an inbox folder, once or continuously"""
        inbox = Inbox(self.args.inbox, self.args.poll_interval)
        _STREAMS[self.args.kind](self.warehouse, inbox).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--tables", help="the folder of the read-only source tables")
    shared.add_argument(
        "--warehouse", help="the folder in which jobs keep tables and models"
    )
    shared.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    shared.add_argument(
        "--local", action="store_true", help="size Spark for this one machine"
    )
    parser = argparse.ArgumentParser(prog="driftmill")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Commands], DataFrame | None]) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, parents=[shared], help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    def with_csv(subparser: argparse.ArgumentParser, required: bool = False) -> None:
        paths = "CSV paths; the first that exists is read"
        subparser.add_argument(
            "--source", nargs="+", default=[], required=required, help=paths
        )
        promise = "no value holds a line break, so that many tasks can share one file"
        subparser.add_argument(
            "--splittable", dest="line_breaks", action="store_false", help=promise
        )

    add(Commands.query).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    add(Commands.listing_job)
    add(Commands.cover_job)
    add(Commands.cover_load)
    train = add(Commands.cover_train)
    with_csv(train)
    train.add_argument("--test-share", type=float, default=0.2)
    train.add_argument("--seed", type=int, default=SEED)
    train.add_argument("--stage", choices=SERVABLE_STAGES, default=PRODUCTION)
    with_csv(add(Commands.encounter_seed), required=True)
    add(Commands.readmission_job).add_argument(
        "--batch-size", type=int, default=BATCH_SIZE
    )
    with_csv(add(Commands.penguin_refresh))
    add(Commands.penguin_sweep)
    add(Commands.score).add_argument("service", choices=_SERVICES)
    serve = add(Commands.serve)
    serve.add_argument(
        "occasion", help="a name for this run; repeating it logs nothing twice"
    )
    serve.add_argument("--model", default=PENGUIN_MODEL)
    scorers = [
        add(x)
        for x in (Commands.score_networks, Commands.score_routed, Commands.monitor)
    ]
    for scorer in scorers:
        scorer.add_argument(
            "folder", nargs="?", help="ONNX files to use instead of the table's"
        )
    add(Commands.audit_models)
    add(Commands.load_test_report)
    for cleanup in (scorers[-1], add(Commands.cleanup)):
        cleanup.add_argument(
            "--now", type=datetime.fromisoformat, help="UTC unless it has a zone"
        )
        cleanup.add_argument("--days-to-keep", type=int, default=RETENTION_DAYS)
    add(Commands.delete_failed_runs)
    stream = add(Commands.stream)
    stream.add_argument("kind", choices=_STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--poll-interval", help='such as "1 minute"; without it, runs once'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and store or show its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("driftmill").setLevel(logging.INFO)
    spark = (
        build_session("local[*]", WORKSTATION_SETTINGS)
        if args.local
        else build_session()
    )
    result = args.command(Commands(spark, args))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=40)
