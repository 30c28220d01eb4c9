"""Base classes for ``pyspark.ml.Pipeline`` stages that are persisted without pickling.

Encoders append numeric features to the array column ``features``. Learners read that column and
add ``prediction``; classifiers also add ``probabilities``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial
from importlib import import_module
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from driftmill.session import run_in_parallel

FEATURES = "features"
PREDICTION = "prediction"
PROBABILITIES = "probabilities"

_TRUSTED_MODULES = ("driftmill.ml.", "pyspark.ml.")


@dataclass(eq=False)
class Learner(Estimator):
    """An estimator whose fields are its parameters. ``fit`` returns a ``Step``."""

    def __post_init__(self) -> None:
        super().__init__()

    def settings(self) -> dict[str, Any]:
        """Return the learner's parameters as they are recorded with a run."""
        params = {field.name: getattr(self, field.name) for field in fields(self)}
        return {"model_type": type(self).__name__, **params}

    def fit_transform(self, df: DataFrame) -> tuple[Step, DataFrame]:
        """Return the fitted step and the transformed training data for the next stage."""
        step = self.fit(df)
        return step, step.transform(df)


@dataclass(eq=False)
class Step(Model):
    """A fitted stage. Its fields are JSON values, DataFrames or lists of MLlib models."""

    def __post_init__(self) -> None:
        super().__init__()

    def feature_names(self) -> list[str]:
        """Return the names of the features that this step appends to ``features``."""
        return []

    def fitted_settings(self) -> dict[str, Any]:
        """Return the effective fit parameters, to be recorded alongside the learner's settings."""
        return {}

    def fit_transform(self, df: DataFrame) -> tuple[Step, DataFrame]:
        """Return this already fitted step and the transformed data, matching ``Learner``'s API."""
        return self, self.transform(df)

    def store(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write the tables and MLlib models under ``path`` and return the step's JSON metadata."""
        values, tables, models = {}, {}, {}
        for field in fields(self):
            value, field_path = getattr(self, field.name), f"{path}/{field.name}"
            if isinstance(value, DataFrame):
                value.write.parquet(field_path)
                tables[field.name] = ", ".join(map(" ".join, value.dtypes))
            elif isinstance(value, list) and any(
                isinstance(item, MLWritable) for item in value
            ):
                save_tasks = [
                    partial(model.save, f"{field_path}/{i}")
                    for i, model in enumerate(value)
                ]
                run_in_parallel(spark, save_tasks)
                models[field.name] = [_qualified_class_name(model) for model in value]
            else:
                values[field.name] = value
        return {
            "type": _qualified_class_name(self),
            "values": values,
            "tables": tables,
            "models": models,
        }

    @staticmethod
    def restore(spark: SparkSession, path: str, metadata: dict[str, Any]) -> Step:
        """Rebuild a step from the files and metadata produced by ``store``."""
        values = dict(metadata["values"])
        for name, schema in metadata["tables"].items():
            values[name] = spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, model_types in metadata["models"].items():
            load_tasks = [
                partial(
                    _resolve_trusted_class(model_type, MLReadable).load,
                    f"{path}/{name}/{i}",
                )
                for i, model_type in enumerate(model_types)
            ]
            values[name] = run_in_parallel(spark, load_tasks)
        return _resolve_trusted_class(metadata["type"], Step)(**values)


def _qualified_class_name(instance: object) -> str:
    return f"{type(instance).__module__}.{type(instance).__name__}"


def _resolve_trusted_class(qualified_name: str, base_class: type) -> type:
    """Import a class by name, allowing only subclasses of ``base_class`` from trusted modules."""
    module, _, name = qualified_name.rpartition(".")
    model_class = (
        getattr(import_module(module), name)
        if module.startswith(_TRUSTED_MODULES)
        else None
    )
    if not (isinstance(model_class, type) and issubclass(model_class, base_class)):
        raise ValueError(f"{qualified_name} is not a model class")
    return model_class
