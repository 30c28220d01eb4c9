"""Parse stored JSON response envelopes and explode their ``data`` arrays into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, schema_of_variant

from driftmill.functions.payloads import parse_body, valid_object_or_null
from driftmill.operators.cleaning import with_columns_no_pushdown
from driftmill.sources.warehouse import StoredTable

POLL_LEDGER_SCHEMA = "poll_id bigint, outcome string, body string"


def parse_bodies(messages: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` with ``schema`` into a ``content`` column, which is null if malformed."""
    parsed_df = with_columns_no_pushdown(
        messages, {"content": parse_body("body", schema)}
    )
    return parsed_df.withColumn("content", valid_object_or_null(col("content")))


def is_json_text(value: Column) -> Column:
    """Check whether a field parsed as ``variant`` is a JSON string, null or missing."""
    return coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(True))


def explode_records(envelopes: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``data`` into one row per object, with ``keep_columns`` and 0-based ``position``."""
    exploded_df = envelopes.select(
        *keep_columns, posexplode("data").alias("position", "record")
    )
    return exploded_df.select(*keep_columns, "position", "record.*")


def explode_rows(
    envelopes: DataFrame, fields: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Explode ``data`` into one row per inner array, mapping values to ``fields`` by position.

    Short arrays are padded with nulls. ``array_no`` is the array's 1-based index within its
    envelope, and ``sent`` holds the original array.
    """
    exploded_df = envelopes.select(
        *keep_columns, posexplode("data").alias("position", "sent")
    )
    field_exprs = [
        f"get(sent, {position}) AS {name}" for position, name in enumerate(fields)
    ]
    return exploded_df.selectExpr(
        *keep_columns, "position + 1 AS array_no", "sent", *field_exprs
    )


def get_unprocessed_polls(
    responses: DataFrame, ledger: StoredTable, raw_table: StoredTable
) -> tuple[DataFrame, str]:
    """Return the deduplicated responses not yet ingested, and the name of the next load.

    Ingestion records its polls in ``ledger``, then writes its rows to ``raw_table`` under the same
    load name. Ledger entries count only once the second write commits, so a failure between the
    two neither loses nor duplicates a poll. Responses are deduplicated on ``poll_id``, reusing the
    join's partitioning to avoid shuffling the bodies twice.
    """
    ingested_loads = ledger.loads()
    if ingested_loads and not raw_table.has_held(ingested_loads[-1]):
        ingested_loads.pop()
    processed_df = ledger.read(ingested_loads).select("poll_id")
    pending_df = responses.join(processed_df, "poll_id", "left_anti").dropDuplicates(
        ["poll_id"]
    )
    return pending_df, f"feed-{len(ingested_loads) + 1}"
