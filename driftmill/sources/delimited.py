"""Lossless reading and writing of CSV files with headers.

Whitespace, quotes and line breaks survive a round trip. An unquoted empty field is null and a
quoted empty field is an empty string, as in the bulk-load format of relational databases.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from driftmill.sources.files import Files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_first_existing_path(
    spark: SparkSession, candidate_paths: Sequence[str]
) -> str | None:
    """Return the first path that exists, or ``None`` if there is none."""
    return next(filter(Files(spark).exists, candidate_paths), None)


def read_csv(
    spark: SparkSession,
    candidate_paths: Sequence[str],
    schema: str | None = None,
    infer_types: bool = False,
    line_breaks: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Read the first candidate file or directory that exists, raising if it has no rows.

    Columns are strings unless ``schema`` or ``infer_types`` is set. Every file's header is
    validated. ``line_breaks`` enables multiline values: each file is read by a single task and the
    rows are then rebalanced. Supply large inputs as many files, or disable the option so Spark can
    split them. ``position`` names an added column of monotonically increasing IDs that follow row
    order but may have gaps.
    """
    path = find_first_existing_path(spark, candidate_paths)
    if path is None:
        raise FileNotFoundError(
            f"none of these paths exists: {', '.join(candidate_paths)}"
        )
    # Without a sentinel nullValue, Spark reads both quoted and unquoted empty fields as null.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=line_breaks,
        nullValue=uuid.uuid4().hex,
        inferSchema=infer_types,
        enforceSchema=False,
        mode="FAILFAST",
    )
    try:
        df = reader.csv(path, schema=schema)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise ValueError(f"{path} is empty") from error
        raise
    if not df.columns or not df.take(1):
        raise ValueError(f"{path} is empty")
    if position:
        df = df.withColumn(position, monotonically_increasing_id() + 1)
    return df.hint("rebalance") if line_breaks else df


def write_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to the directory ``path`` as CSV files, each with a header."""
    df.write.options(
        **_CSV_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path, mode="append")
