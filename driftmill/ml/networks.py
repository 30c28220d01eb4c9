"""Inference with externally trained models exported as ONNX files.

Models are stored as a table of ``model_path``, ``content``, ``input_names`` and ``class_names``.
They are loaded inside the tasks that need them, which scales to thousands of models. Each request
has ``inputs``, a list of ``name`` and ``value`` structs from which each model selects its
features by name; missing features default to 0.

Every request gets a ``status``. Only ``scored`` requests have ``scores``, which are all finite.
All other statuses include a ``reason``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, lit, regexp_replace, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmill.operators.cleaning import dedup_by_key
from driftmill.operators.joins import fits_broadcast, join_lookup
from driftmill.operators.lanes import (
    apply_salted_cogroup,
    matrix_to_arrow,
    register_pickle_by_value,
)
from driftmill.operators.ordering import with_row_id
from driftmill.sources.files import Files

SCORED = "scored"
FAILED = "failed"
NOT_LOADED = "not_loaded"
NO_FILE = "no_file"
INPUTS_COLUMN = "inputs"

_MODEL_FILE_COLUMNS = ("model_path", "content", "input_names", "class_names")
_NAME_LIST_TYPE = pa.list_(pa.string())
_OUTCOME_SCHEMA = (
    "status string, reason string, scores array<double>, class_names array<string>"
)


class _OnnxModel:
    """A task-local ONNX model. A valid model maps an input matrix to one output row per request."""

    def __init__(self, file: Mapping[str, Any] | None) -> None:
        self.file = file or dict.fromkeys(_MODEL_FILE_COLUMNS)
        self.status, self.reason = (
            (SCORED, None) if file else (NO_FILE, "no file was saved")
        )
        if file:
            try:
                self._load()
            except ImportError:
                raise
            except Exception as error:
                self.status = NOT_LOADED
                self.reason = " ".join(str(error).split())

    def _load(self) -> None:
        import onnxruntime

        if missing := [
            name for name in ("content", "input_names") if not self.file[name]
        ]:
            raise ValueError(f"the file has no {missing[0]}")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads, options.log_severity_level = 1, 4
        content = bytes(self.file["content"])
        providers = ["CPUExecutionProvider"]
        self._session = onnxruntime.InferenceSession(content, options, providers)
        if (
            len(self._session.get_inputs()) != 1
            or len(self._session.get_outputs()) != 1
        ):
            raise ValueError("the model does not have one input and one output")
        self._width = self._run(np.ones((3, len(self.file["input_names"])))).shape[1]

    def _run(self, inputs: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            input_feed = {self._session.get_inputs()[0].name: inputs.astype(np.float32)}
        outputs = np.asarray(self._session.run(None, input_feed)[0], np.float64)
        if outputs.ndim != 2 or len(outputs) != len(inputs) or not outputs.size:
            raise ValueError("the output is not a matrix with a row per request")
        return outputs

    def _outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Run inference, bisecting the batch on error so that only the offending rows fail."""
        try:
            return self._run(inputs)
        except Exception:
            if len(inputs) <= 1:
                return np.full((len(inputs), self._width), np.nan)
            return np.vstack(
                [self._outputs(half) for half in np.array_split(inputs, 2)]
            )

    def _matrix(self, inputs: pa.ListArray, default: float) -> np.ndarray:
        names = pa.array(self.file["input_names"], pa.string()).dictionary_encode()
        entries = pc.list_flatten(inputs)
        row_idx = pc.list_parent_indices(inputs)
        unused_idx = len(names.dictionary)
        col_idx = pc.index_in(
            pc.struct_field(entries, "name"), names.dictionary
        ).fill_null(unused_idx)
        matrix = np.full((len(inputs), unused_idx + 2), default)
        matrix[np.asarray(row_idx), np.asarray(col_idx)] = np.asarray(
            pc.struct_field(entries, "value")
        )
        return matrix[:, np.asarray(names.indices.fill_null(unused_idx + 1))]

    def answer(self, requests: pa.Table, default: float = 0.0) -> pa.Table:
        """Score the requests, replacing their inputs with the ``_OUTCOME_SCHEMA`` columns."""
        num_rows = requests.num_rows
        inputs = requests[INPUTS_COLUMN].combine_chunks()
        status, reason = (
            pa.scalar(text, pa.string()) for text in (self.status, self.reason)
        )
        scores = pa.nulls(num_rows, pa.list_(pa.float64()))
        is_invalid = np.zeros(num_rows, bool)
        if self.status == SCORED:
            outputs = self._outputs(self._matrix(inputs, default))
            is_invalid = ~np.isfinite(outputs).all(axis=1)
            scores = pc.if_else(is_invalid, scores, matrix_to_arrow(outputs))
        outcome = {
            "status": pc.if_else(is_invalid, FAILED, status),
            "reason": pc.if_else(is_invalid, "an output is not finite", reason),
            "scores": scores,
            "class_names": pa.repeat(
                pa.scalar(self.file["class_names"], _NAME_LIST_TYPE), num_rows
            ),
        }
        passthrough = {
            name: requests[name]
            for name in requests.column_names
            if name != INPUTS_COLUMN
        }
        return pa.table(passthrough | outcome)


def _build_output_schema(requests_df: DataFrame) -> StructType:
    return StructType(
        [*requests_df.drop(INPUTS_COLUMN).schema, *StructType.fromDDL(_OUTCOME_SCHEMA)]
    )


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the latest file for each path, since each save overwrites the previous one."""
    return dedup_by_key(
        files_df.select("file_id", *_MODEL_FILE_COLUMNS),
        ["model_path"],
        ["file_id"],
        "last",
    )


def read_onnx_models(
    spark: SparkSession, model_dir: str, default_inputs: Sequence[str] = ()
) -> DataFrame:
    """Read ``.onnx`` files recursively; ``model_path`` is the relative path without extension.

    An optional ``.json`` sidecar with the same name may specify ``input_names``, which falls back
    to ``default_inputs``, and ``class_names``.
    """
    relative_path = substr("path", lit(len(Files(spark).qualified(model_dir)) + 2))

    def read_files(extension: str) -> DataFrame:
        options = {"pathGlobFilter": f"*.{extension}", "recursiveFileLookup": True}
        path = regexp_replace(relative_path, rf"\.{extension}$", "").alias("model_path")
        return spark.read.load(model_dir, "binaryFile", **options).select(
            path, "content"
        )

    schema = "input_names array<string>, class_names array<string>"
    metadata_df = read_files("json").selectExpr(
        "model_path", f"from_json(string(content), '{schema}') AS note"
    )
    input_names = coalesce("note.input_names", lit(list(default_inputs))).alias(
        "input_names"
    )
    models_df = read_files("onnx").join(metadata_df, "model_path", "left")
    return models_df.select("model_path", "content", input_names, "note.class_names")


def _score_by_key(
    requests_df: DataFrame, models_df: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Cogroup requests with their model and score them, salting hot keys across several tasks."""
    schema = _build_output_schema(requests_df)
    # Timestamps arrive tagged with the session time zone but must be returned tagged as UTC.
    arrow_schema = to_arrow_schema(schema)

    def score_group(requests: pa.Table, files: pa.Table) -> pa.Table:
        model = _OnnxModel(
            files.to_pylist()[0] if requests.num_rows and files.num_rows else None
        )
        return model.answer(requests.drop_columns("_lane")).cast(arrow_schema)

    files_df = models_df.select(*dict.fromkeys([key, *_MODEL_FILE_COLUMNS]))
    return apply_salted_cogroup(
        requests_df, files_df, key, salt_column, score_group, schema, prune_shared=True
    )


def score_routed(requests_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score each request with the model at its ``model_path``, preserving its other columns."""
    routing_key = coalesce(concat(lit("="), "model_path"), lit(""))
    keyed_dfs = (
        df.withColumn("_route", routing_key) for df in (requests_df, models_df)
    )
    return _score_by_key(*keyed_dfs, "_route", "request_id").drop("_route")


def score_with_all_models(requests_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Score every request with every model and add the model's ``model_path``.

    If the models are small enough, they are broadcast to avoid shuffling the requests.
    """
    if not fits_broadcast(models_df):
        indexed_df = with_row_id(models_df, ["model_path"], "_network")
        num_models = indexed_df.count()
        model_ids = expr(
            f"explode(if({num_models} > 0, sequence(1L, {num_models}), NULL))"
        )
        exploded_df = requests_df.withColumn("_network", model_ids)
        scored_df = _score_by_key(exploded_df, indexed_df, "_network", "request_id")
        paths_df = indexed_df.select("_network", "model_path")
        return join_lookup(
            scored_df, paths_df, ["_network"], spread_by=["request_id"]
        ).drop("_network")
    files = models_df.select(*_MODEL_FILE_COLUMNS).toArrow().to_pylist()
    broadcast_files = requests_df.sparkSession.sparkContext.broadcast(files)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = list(map(_OnnxModel, broadcast_files.value))
        for batch in batches:
            for model in models:
                results = model.answer(pa.table(batch))
                path = pa.repeat(model.file["model_path"], batch.num_rows)
                yield from results.append_column("model_path", path).to_batches()

    return requests_df.mapInArrow(
        score_partition, _build_output_schema(requests_df).add("model_path", "string")
    )


def smoke_test_models(
    models_df: DataFrame, sample_inputs: Mapping[str, float], default: float
) -> DataFrame:
    """Load each model and score one row of ``sample_inputs``, using ``default`` for missing ones.

    Return ``model_path`` and the outcome columns for each model.
    """
    entry_type = pa.struct({"name": pa.string(), "value": pa.float64()})
    inputs = pa.array([list(sample_inputs.items())], pa.list_(entry_type))

    def smoke_test_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = []
            for file in batch.to_pylist():
                request = pa.table(
                    {"model_path": [file["model_path"]], INPUTS_COLUMN: inputs}
                )
                results.append(_OnnxModel(file).answer(request, default))
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    return models_df.select(*_MODEL_FILE_COLUMNS).mapInArrow(
        smoke_test_partition, _build_output_schema(models_df.select("model_path"))
    )


register_pickle_by_value(__name__)
