"""Ingest stored listing feed responses into the raw table."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, forall, isnotnull, lit, size

from driftmill.functions.columns import all_of, first_matching_label
from driftmill.functions.times import parse_date
from driftmill.operators.joins import join_lookup
from driftmill.operators.ordering import running_sums
from driftmill.schemas import LISTING_FIELDS, LISTING_RAW_SCHEMA
from driftmill.session import is_single_machine, materialize, scratch_path
from driftmill.sources.database import DatabaseTable
from driftmill.sources.feeds import (
    POLL_LEDGER_SCHEMA,
    explode_records,
    is_json_text,
    parse_bodies,
    get_unprocessed_polls,
)
from driftmill.sources.tables import read_table
from driftmill.sources.warehouse import StoredTable, Warehouse

DATABASE_URL_SETTING = "spark.driftmill.databaseUrl"
HTTP_OK, HTTP_END_OF_DATA = 200, 400

# Parse text fields as variants, because a string column would coerce any JSON value to text.
_TEXT_FIELDS = [
    name for name, data_type in LISTING_FIELDS.items() if data_type != "double"
]
_RECORD_SCHEMA = ", ".join(
    f"{n} {'variant' if n in _TEXT_FIELDS else 'double'}" for n in LISTING_FIELDS
)
_ENVELOPE_SCHEMA = f"group_number int, day variant, batch_number int, data array<struct<{_RECORD_SCHEMA}>>"


def _is_valid_record(record: Column) -> Column:
    return all_of(
        [isnotnull(record), *(is_json_text(record[name]) for name in _TEXT_FIELDS)]
    )


def parse_polls(responses: DataFrame) -> DataFrame:
    """Parse response envelopes and add ``outcome``. Keep ``body`` only if failed or malformed."""
    polls = parse_bodies(responses, _ENVELOPE_SCHEMA).selectExpr(
        "*", "content.*", "try_cast(content.day AS string) AS feed_day"
    )
    is_valid = all_of(
        [
            *map(isnotnull, ("group_number", "feed_day", "batch_number", "data")),
            is_json_text(col("day")),
            forall("data", _is_valid_record),
        ]
    )
    outcome = first_matching_label(
        {
            "end_of_data": col("http_status") == HTTP_END_OF_DATA,
            "failed": col("http_status") != HTTP_OK,
            "malformed": ~is_valid,
            "empty": size("data") == 0,
        },
        "landed",
    )
    return polls.withColumn("outcome", outcome).selectExpr(
        "poll_id",
        "outcome",
        "group_number",
        "feed_day",
        "batch_number",
        "received_at AS ingestion_ts",
        "if(outcome = 'landed', data, NULL) AS data",
        "if(outcome IN ('failed', 'malformed'), body, NULL) AS body",
    )


def _assign_batch_ids(valid_polls: DataFrame, raw: StoredTable) -> DataFrame:
    """Assign each poll a ``batch_id`` and listing ``first_id``, after the maximum stored IDs."""
    max_batch_id, max_listing_id = raw.highest("batch_id", "listing_id", default=0)
    poll_sizes = valid_polls.selectExpr("poll_id", "size(data) AS size")
    offsets = running_sums(
        poll_sizes, ["poll_id"], {"polls": lit(1), "rows": "size"}, inclusive=False
    )
    return offsets.selectExpr(
        "poll_id",
        f"polls + {max_batch_id + 1} AS batch_id",
        f"rows + {max_listing_id + 1} AS first_id",
    )


def land_listing_feed(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append the records of all new polls to the raw table, one batch per poll, and return them.

    Every poll is recorded in ``listing_polls``, which also quarantines failed and malformed polls.
    """
    raw = warehouse.table("listing_raw", LISTING_RAW_SCHEMA)
    ledger = warehouse.table("listing_polls", POLL_LEDGER_SCHEMA)
    unprocessed, load_name = get_unprocessed_polls(responses, ledger, raw)
    polls = materialize(parse_polls(unprocessed))
    if polls.isEmpty():
        return raw.read([])
    valid_polls = polls.where("outcome = 'landed'")
    polls_with_ids = join_lookup(
        valid_polls, _assign_batch_ids(valid_polls, raw), ["poll_id"], "inner"
    )
    envelope_columns = [
        "batch_id",
        "first_id",
        "group_number",
        "feed_day",
        "batch_number",
        "ingestion_ts",
    ]
    listings = (
        explode_records(polls_with_ids, envelope_columns)
        .withColumns({name: col(name).cast("string") for name in _TEXT_FIELDS})
        .withColumn("prev_sold_date", parse_date("prev_sold_date"))
        .withColumn("listing_id", expr("first_id + position"))
    )
    ledger.append(polls, load_name)
    raw.append(listings, load_name)
    for table in (ledger, raw):
        table.compact()
    return raw.read([load_name])


def listing_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the new rows, continuing the batch and listing ID sequences."""
    warehouse = Warehouse.scratch(spark, data_dir, "listing_raw")
    return land_listing_feed(warehouse, read_table(spark, data_dir, "listing_feed"))


def _embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database.

    The database is on disk if the scratch path is on the local filesystem, otherwise in memory.
    """
    if not is_single_machine(spark):
        raise ValueError(
            f"set {DATABASE_URL_SETTING} to a database that all executors reach"
        )
    scratch_uri = urlsplit(scratch_path(spark, "database"))
    storage_type = "directory" if scratch_uri.scheme in ("", "file") else "memory"
    return f"jdbc:derby:{storage_type}:{scratch_uri.path};create=true"


def listing_database_copy(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Bulk load the raw listings into a relational database and read them back in parallel.

    The JDBC URL is ``url`` or the session's ``spark.driftmill.databaseUrl``. If neither is set, a
    single-machine session uses a new embedded database, visible only to its own process.
    """
    url = (
        url
        or spark.conf.get(DATABASE_URL_SETTING, None)
        or _embedded_database_url(spark)
    )
    listings = read_table(spark, data_dir, "listing_raw")
    table = DatabaseTable(spark, url, "listing_raw", key="listing_id")
    table.ensure(listings.select(*sorted(listings.columns)))
    table.append(listings)
    return table.read().select(*listings.columns)
