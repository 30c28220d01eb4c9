"""Read-only access to the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory.

    The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages``
    (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). Each may have extra columns.
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
