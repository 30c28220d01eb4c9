"""Tests for scoring with ONNX models."""

import json
from datetime import UTC, datetime

import numpy as np
import pytest

from driftmill.ml.networks import get_latest_files, read_onnx_models
from driftmill.operators import lanes
from driftmill.plans import load_duckdb_statements
from driftmill.plans.penguins.scoring import ORDINAL_INPUTS, score_with_networks
from driftmill.plans.registry.audit import audit_models
from driftmill.plans.serving.logging_job import MonitoringJob
from driftmill.plans.serving.routing import registry_routed_scoring, score_by_registry
from driftmill.schemas import (
    MEASUREMENTS,
    MODEL_FILES_SCHEMA,
    MODEL_RUNS_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    SERVING_LOG_SCHEMA,
)
from driftmill.sources.warehouse import Warehouse
from tests.small_inputs import run_with_interruptions
from tests.support import (
    AT_SCALE_SETTINGS,
    make_df,
    run_sql,
    sample_dir,
    settings,
    collect_tuples,
)

onnxruntime = pytest.importorskip("onnxruntime")

PENGUIN_BODY = json.dumps(
    {**dict(zip(MEASUREMENTS, (1, 2, 4, 3))), "island": "Tolvane"}
)
# Passes validation but overflows the models' float32 inputs.
OVERFLOW_PENGUIN_BODY = json.dumps(dict.fromkeys(MEASUREMENTS, 1e39))


def make_linear_network(weights):
    """Hand-encode the protobuf for an ONNX model that multiplies its input by a small matrix."""

    def encode_field(field_number, *parts):
        size = len(payload := b"".join(parts))
        return bytes([field_number << 3 | 2, size & 127 | 128, size >> 7]) + payload

    tensor_header = bytes([8, weights.shape[0], 8, weights.shape[1], 16, 1])
    initializer = encode_field(
        5,
        tensor_header,
        encode_field(8, b"w"),
        encode_field(9, weights.astype("<f4").tobytes()),
    )
    matmul_node = encode_field(
        1,
        encode_field(1, b"x"),
        encode_field(1, b"w"),
        encode_field(2, b"y"),
        encode_field(4, b"MatMul"),
    )
    float_type = encode_field(2, encode_field(1, bytes([8, 1])))
    graph_io = encode_field(11, encode_field(1, b"x"), float_type) + encode_field(
        12, encode_field(1, b"y"), float_type
    )
    return (
        bytes([8, 8])
        + encode_field(8, bytes([16, 13]))
        + encode_field(7, encode_field(2, b"g"), matmul_node, initializer, graph_io)
    )


@pytest.mark.parametrize(
    "session_settings", [{}, AT_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_scoring_returns_one_row_per_loaded_model_and_valid_request(
    spark, warehouse, tmp_path, session_settings
):
    model_dir = tmp_path / "the networks"
    model_dir.mkdir()
    (model_dir / "corrupt.onnx").write_bytes(b"made up to be unreadable")
    (model_dir / "narrow.onnx").write_bytes(make_linear_network(np.eye(2)))
    bodies = [
        (1, PENGUIN_BODY),
        (1, PENGUIN_BODY),
        (2, "{}"),
        (3, OVERFLOW_PENGUIN_BODY),
    ]
    request_rows = [
        {"request_id": n, "service": "penguin", "body": body} for n, body in bodies
    ]

    def score():
        models = read_onnx_models(spark, str(model_dir), ORDINAL_INPUTS)
        return score_with_networks(
            warehouse, make_df(spark, SCORE_REQUESTS_SCHEMA, request_rows), models
        )

    with settings(spark, session_settings):
        with pytest.raises(RuntimeError, match="no network"):
            score()
        (model_dir / "island.onnx").write_bytes(
            make_linear_network(np.eye(7)[:, [5]] / 8)
        )
        (model_dir / "sizes.onnx").write_bytes(make_linear_network(np.eye(3) / 8))
        metadata = {"input_names": MEASUREMENTS[2::-1], "class_names": ["c", "b", "a"]}
        (model_dir / "sizes.json").write_text(json.dumps(metadata))
        assert collect_tuples(
            score(), "request_id", "model", "status", "prediction", "probabilities"
        ) == [
            (1, "island", "scored", "Negative", [0.75, 0.25]),
            (1, "sizes", "scored", "c", [0.5, 0.25, 0.125]),
            (3, "island", "failed", None, None),
            (3, "sizes", "failed", None, None),
        ]
    skipped_table = warehouse.table(
        "penguin_networks_skipped", "model_path string, reason string"
    )
    assert collect_tuples(skipped_table.read().where("reason > ''"), "model_path") == [
        ("corrupt",),
        ("narrow",),
    ]
    assert collect_tuples(
        warehouse.table("penguin_network_rejects", "request_id long").read()
    ) == [(2,)]


@pytest.fixture
def saved(spark):
    """Return one model's versions, runs and files. Version 6 has no run; version 4 has no file."""
    listing_inputs = [
        "city_Town",
        "city_town",
        None,
        "house_size",
        "zip_code_601",
        "unknown",
    ]
    file_rows = [
        (0, "1", b"made up, and overwritten later", MEASUREMENTS),
        (1, "1", make_linear_network(np.eye(4)), MEASUREMENTS, list("abcd")),
        (2, "2", make_linear_network(-np.eye(4)), MEASUREMENTS),
        (3, "3", b"made up to be unreadable", MEASUREMENTS),
        (
            5,
            "5",
            make_linear_network(np.array([[1], [2], [4], [8], [16], [32]])),
            listing_inputs,
        ),
        (7, "7", make_linear_network(np.full((4, 2), np.nan)), MEASUREMENTS),
    ]
    stages = dict.fromkeys(range(1, 8), "None") | {1: "Production", 2: "Staging"}
    return (
        make_df(
            spark,
            MODEL_VERSIONS_SCHEMA,
            [(n, "m", n, f"r{n}", stage) for n, stage in stages.items()],
        ),
        make_df(
            spark,
            MODEL_RUNS_SCHEMA,
            [{"run_id": f"r{n}", "model_path": n} for n in "123457"],
        ),
        make_df(spark, MODEL_FILES_SCHEMA, file_rows),
    )


def test_each_request_is_scored_by_its_routed_version(
    spark, saved, at_scale, monkeypatch
):
    monkeypatch.setattr(lanes, "LANE_ROWS", 5)
    listing_body = {
        "bed": 1,
        "bath": 1,
        "acre_lot": 1,
        "house_size": "100",
        "zip_code": 601,
    }
    listing_body = json.dumps(
        listing_body | dict.fromkeys(("status", "city", "state"), "Town")
    )
    cases = [
        *[("penguin", None, PENGUIN_BODY, "scored", "c", None)] * 30,
        ("penguin", 2, PENGUIN_BODY, "scored", "0", None),
        ("listing", 5, listing_body, "scored", None, 817),
        ("penguin", None, OVERFLOW_PENGUIN_BODY, "failed", None, None),
        ("penguin", 3, PENGUIN_BODY, "not_loaded", None, None),
        ("penguin", 4, PENGUIN_BODY, "no_file", None, None),
        ("penguin", 6, PENGUIN_BODY, "no_file", None, None),
        ("penguin", 9, PENGUIN_BODY, "not_found", None, None),
        ("penguin", None, "[]", "invalid", None, None),
        ("listing", 9, PENGUIN_BODY, "invalid", None, None),
        ("other", None, PENGUIN_BODY, "invalid", None, None),
    ]
    request_rows = [
        (n, service, "m", pinned_version, None, body)
        for n, (service, pinned_version, body, *_) in enumerate(cases)
    ]
    versions_df, runs_df, files_df = saved
    requests_df = make_df(spark, SCORE_REQUESTS_SCHEMA, request_rows * 2)
    responses_df = score_by_registry(
        requests_df, versions_df, runs_df, get_latest_files(files_df)
    )
    expected = [(n, *case[3:]) for n, case in enumerate(cases)]
    assert (
        collect_tuples(
            responses_df, "request_id", "status", "prediction", "predicted_value"
        )
        == expected
    )


def test_unpinned_requests_fall_back_to_staging_if_production_fails_to_load(
    spark, saved
):
    _, runs_df, files_df = saved
    version_stages = [("m", 3, "Production"), ("m", 2, "Staging")]
    version_stages += [("n", 3, "Production"), ("n", 4, "Staging")]
    version_rows = [
        (version_id, name, n, f"r{n}", stage)
        for version_id, (name, n, stage) in enumerate(version_stages)
    ]
    targets = [("m", None), ("m", 3), ("n", None)]
    request_rows = [
        (n, "penguin", *target, None, PENGUIN_BODY) for n, target in enumerate(targets)
    ]
    requests_df = make_df(spark, SCORE_REQUESTS_SCHEMA, request_rows)
    versions_df = make_df(spark, MODEL_VERSIONS_SCHEMA, version_rows)
    responses_df = score_by_registry(
        requests_df, versions_df, runs_df, get_latest_files(files_df)
    )
    assert collect_tuples(responses_df, "request_id", "route", "status") == [
        (0, "staging", "scored"),
        (1, "pinned", "not_loaded"),
        (2, "production", "not_loaded"),
    ]


def test_sample_routing_matches_sql_and_predictions_match_onnxruntime(spark):
    data_dir = sample_dir("sf0.01")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        responses = registry_routed_scoring(spark, data_dir).toArrow()
    expected_routing = run_sql(
        data_dir, load_duckdb_statements()["request_version_routing"]
    )
    merged = responses.to_pandas().merge(
        expected_routing.to_pandas(), on="request_id", validate="1:1"
    )
    is_fallback = (merged["route_x"] == "staging") & (merged["route_y"] == "production")
    assert len(merged) == responses.num_rows == expected_routing.num_rows
    assert not set(merged[is_fallback]["status"]) & {"not_loaded", "no_file"}
    for name in ("route", "model_version", "run_id"):
        assert merged[~is_fallback][f"{name}_x"].equals(
            merged[~is_fallback][f"{name}_y"]
        )

    latest_files_sql = """SELECT run_id, arg_max(content, file_id) AS content,
        arg_max(input_names, file_id) AS inputs
        FROM model_runs JOIN model_files USING (model_path) GROUP BY run_id"""
    scored_listings = responses.to_pandas().query(
        "service == 'listing' and status == 'scored'"
    )
    for statement in (
        latest_files_sql,
        "SELECT DISTINCT request_id, body FROM score_requests",
    ):
        scored_listings = scored_listings.merge(
            run_sql(data_dir, statement).to_pandas()
        )
    assert scored_listings["run_id"].nunique() > 10
    for row in scored_listings.itertuples():
        listing = json.loads(row.body)
        feature_values = listing | {
            f"{field}_{value}": 1 for field, value in listing.items()
        }
        session = onnxruntime.InferenceSession(bytes(row.content))
        inputs = np.array(
            [[feature_values.get(name, 0) for name in row.inputs]], np.float32
        )
        (expected_price,) = session.run(None, {session.get_inputs()[0].name: inputs})[
            0
        ].ravel()
        assert row.predicted_value == pytest.approx(expected_price, rel=1e-4)


def test_audit_distinguishes_missing_from_broken_models(spark, warehouse, saved):
    versions_df, runs_df, files_df = saved
    seeded_warehouse = Warehouse(
        spark, warehouse.root, {"model_versions": versions_df, "model_runs": runs_df}
    )
    report_df = audit_models(seeded_warehouse, files_df)
    assert collect_tuples(
        report_df, "version_id", "serving", "file_id", "status", "probe_outputs"
    ) == [
        (1, True, 1, "ok", pytest.approx([44.5, 17.1, 200, 4200])),
        (2, False, 2, "ok", pytest.approx([-44.5, -17.1, -200, -4200])),
        (3, False, 3, "not_loaded", None),
        (4, False, None, "no_file", None),
        (5, False, 5, "ok", [63]),
        (6, False, None, "no_run", None),
        (7, False, 7, "failed", None),
    ]
    assert collect_tuples(report_df.where("reason > ''"), "version_id") == [(3,), (7,)]


def test_requests_are_logged_exactly_once_across_restarts_and_retention_cleanup(
    spark, warehouse, saved
):
    versions_df, runs_df, files_df = saved
    expired_ts = datetime(2025, 1, 1, tzinfo=UTC)
    now = datetime(2025, 7, 1, tzinfo=UTC)
    timeout_row = {"log_id": 40, "model_name": "m", "error_type": "timeout"}
    existing_log_df = make_df(spark, SERVING_LOG_SCHEMA, [timeout_row])
    seed_tables = {
        "model_versions": versions_df,
        "model_runs": runs_df,
        "serving_log": existing_log_df,
    }
    job = MonitoringJob(
        Warehouse(spark, warehouse.root, seed_tables), get_latest_files(files_df)
    )
    cases = [
        ("m", None, expired_ts, PENGUIN_BODY),
        ("m", 3, now, PENGUIN_BODY),
        ("m", 7, now, PENGUIN_BODY),
        ("m", 1, now, "{"),
    ]
    cases += [(None, None, now, PENGUIN_BODY), ("m", None, now, PENGUIN_BODY)]
    requests_df = make_df(
        spark,
        SCORE_REQUESTS_SCHEMA,
        [(n, "penguin", *x) for n, x in enumerate(cases)] * 2,
    )

    first_batch_df = requests_df.where("request_id < 5")
    first_result_df = run_with_interruptions(
        warehouse, lambda: job.run(first_batch_df, now)
    )
    error_counts = [("model_not_loaded", 1), ("prediction_error", 1), ("timeout", 1)]
    assert collect_tuples(first_result_df, "label", "total") == [
        ("c", 1),
        *error_counts,
    ]
    assert collect_tuples(job.log.read(), "log_id") == [(40,), (42,), (43,)]
    assert collect_tuples(job.run(requests_df, now), "label", "total") == [
        ("c", 1),
        *error_counts,
    ]
    assert collect_tuples(job.log.read(), "log_id") == [(40,), (42,), (43,), (44,)]
    assert collect_tuples(job.invalid.read()) == [
        (3, "penguin", ["body:malformed"], "{")
    ]
