"""Spark session setup, the shared checkpoint directory, and helpers for running actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs run many short actions, so these settings reduce the per-action overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}
# Additional settings for a few gigabytes of data on a single machine.
WORKSTATION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
    "spark.broadcast.blockSize": "256k",
    "spark.buffer.pageSize": "2m",
}

T = TypeVar("T")

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("driftmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A temporary folder stands in for it on a single machine only.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not is_single_machine(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="driftmill-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Checkpoint like ``materialize`` using far less disk, preserving partitions and row order.

    Data with only numeric, boolean and string columns is stored as compressed Parquet blocks, so
    each read needs a Python worker. Upstream shuffle files are cleaned up immediately rather than
    at a later garbage collection.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.table(batch), sink, compression="zstd", write_statistics=False
            )
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(block.as_buffer()).read(
                    use_threads=False
                ).to_batches()

    can_compress = all(
        isinstance(field.dataType, NumericType)
        or field.dataType in (BooleanType(), StringType())
        for field in rows.schema
    )
    source_df = (
        rows.mapInArrow(compress_batches, "block binary") if can_compress else rows
    )
    stored_df = materialize(source_df)
    source_df.rdd.cleanShuffleDependencies(blocking=True)
    return (
        stored_df.mapInArrow(decompress_batches, rows.schema)
        if can_compress
        else stored_df
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows to the driver; raise rather than truncate if there are more."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can read it without starting Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""

    def run(action: Callable[[], T]) -> T:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), action)
            for action in actions
        ]
        return [future.result() for future in futures]
