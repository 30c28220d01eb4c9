"""Full refresh: reload, clean, train three classifiers, select the best, and audit the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from driftmill.ml.bundle import ModelBundle
from driftmill.ml.forest import ForestClassifier
from driftmill.ml.knn import NeighbourClassifier
from driftmill.ml.scoring import try_run_concurrently
from driftmill.ml.stages import Learner
from driftmill.ml.svm import SupportVectorClassifier
from driftmill.ml.training import Trial
from driftmill.operators.cleaning import is_complete
from driftmill.plans.penguins.cleaning import (
    KEY,
    LABEL,
    clean_table,
    raw_table,
    refresh_tables,
)
from driftmill.plans.penguins.models import PREDICTIONS, on_measurements, split_birds
from driftmill.schemas import MEASUREMENTS, PENGUIN_RAW_SCHEMA
from driftmill.session import run_in_parallel, create_literal_df
from driftmill.sources.delimited import read_csv
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import Warehouse


def build_refresh_learners() -> dict[str, Learner]:
    """Return the default learners for a refresh, in tie-break order."""
    return {
        "knn": NeighbourClassifier(LABEL, KEY, k=5),
        "rf": ForestClassifier(LABEL, trees=200, max_depth=10),
        "svm": SupportVectorClassifier(LABEL, "radial", c=1.0, gamma=0.25),
    }


class RefreshJob:
    """Overwrites all tables and models, so they retain no data from earlier runs."""

    def __init__(
        self, warehouse: Warehouse, learners: Mapping[str, Learner] | None = None
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.learners = learners or build_refresh_learners()
        self.models = warehouse.editions("penguin_models")
        self.predictions = warehouse.table("penguin_predictions", PREDICTIONS)

    def run_from_csv(
        self, csv_paths: Sequence[str], line_breaks: bool = True
    ) -> DataFrame:
        """Refresh from the first existing file in ``csv_paths``, which must have a header row."""
        return self.run(
            read_csv(self.spark, csv_paths, PENGUIN_RAW_SCHEMA, line_breaks=line_breaks)
        )

    def run(self, source_df: DataFrame) -> DataFrame:
        """Reload, clean, train and audit; return each model's prediction for every clean row."""
        best_name = self.train(refresh_tables(self.warehouse, source_df))
        if failed_checks := [
            row.check_name
            for row in self.audit(source_df).where("NOT passed").collect()
        ]:
            raise RuntimeError(
                f"the refresh failed its audit: {', '.join(failed_checks)}"
            )
        scored_df = self.predictions.read(self.learners)
        predictions_df = scored_df.withColumnRenamed("prediction", "predicted")
        return predictions_df.withColumn("is_best", col("model") == best_name)

    def train(self, penguins_df: DataFrame) -> str:
        """Train all models and return the name of the best by macro F1.

        The models, a copy of the best one and their metadata are published together.
        """
        experiment = split_birds(penguins_df)
        with self.models.new() as output_dir:

            def train_model(name: str) -> Trial:
                model = experiment.fit(on_measurements(self.learners[name]))
                model.save(self.spark, f"{output_dir}/models/{name}")
                scored_df = model.predict(experiment.rows).withColumn(
                    "model", lit(name)
                )
                self.predictions.append(scored_df, name)
                return Trial(
                    model, experiment.evaluate(model, self.predictions.read([name]))
                )

            training_tasks = [partial(train_model, name) for name in self.learners]
            trials = dict(
                zip(self.learners, run_in_parallel(self.spark, training_tasks))
            )
            best_name = max(trials, key=lambda name: trials[name].macro_f1)
            trials[best_name].model.save(self.spark, f"{output_dir}/best_model")
            metadata = {
                "features": MEASUREMENTS,
                "classes": trials[best_name].model.classes,
                "metrics": {name: trial.metrics for name, trial in trials.items()},
                "train_rows": experiment.training.size,
                "test_rows": trials[best_name].metrics["n_samples_test"],
                "best_model": best_name,
            }
            self.warehouse.files.write_json(f"{output_dir}/metadata.json", metadata)
        return best_name

    def audit(self, source_df: DataFrame) -> DataFrame:
        """Reconcile stored row counts with the source and check that saved artifacts load.

        Returns one row per check, whether it passed or failed.
        """
        complete_count = count_if(is_complete(source_df, [LABEL, *MEASUREMENTS]))
        source_rows, complete_rows = source_df.agg(count("*"), complete_count).first()
        raw_rows = raw_table(self.warehouse).read().count()
        clean_rows = clean_table(self.warehouse).read().count()

        def load_model(path: str) -> ModelBundle:
            return ModelBundle.load(self.spark, f"{self.models.current()}/{path}")

        def load_label_mapping() -> int:
            encoding_dir = self.warehouse.editions("penguin_encoding").current()
            return self.spark.read.parquet(f"{encoding_dir}/label_mapping").count()

        read_json = self.warehouse.files.read_json
        artifact_loaders = {
            **{name: partial(load_model, f"models/{name}") for name in self.learners},
            "best_model": partial(load_model, "best_model"),
            "label_mapping": load_label_mapping,
            "metadata": lambda: read_json(f"{self.models.current()}/metadata.json"),
        }
        loaded = try_run_concurrently(self.spark, artifact_loaders)
        checks = [
            ("raw_rows", raw_rows, raw_rows == source_rows),
            ("clean_rows", clean_rows, 0 < clean_rows == complete_rows),
            *((name, int(name in loaded), name in loaded) for name in artifact_loaders),
        ]
        rows = [
            dict(zip(("check_name", "observed", "passed"), check)) for check in checks
        ]
        return create_literal_df(
            self.spark, rows, "check_name string, observed bigint, passed boolean"
        )


def penguin_refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, then check the stored row counts and that every saved artifact loads."""
    source_df = read_table(spark, data_dir, "penguin_raw")
    job = RefreshJob(Warehouse.scratch(spark))
    job.train(refresh_tables(job.warehouse, source_df))
    return job.audit(source_df)
