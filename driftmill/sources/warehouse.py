"""Storage for job tables and models, backed by immutable, versioned directories.

Parquet cannot be safely overwritten while it is being read, and a job can fail at any point. Each
write therefore goes to a new version directory, which is committed by creating a marker file. A
table's rows are grouped into named *loads*, and readers use the latest version of each load.
Rewriting a load replaces it, which makes job steps idempotent.

Jobs that write frequently ``compact`` their tables, merging many small directories into one while
preserving load names. This avoids having to open one directory for every previous step.

Each load supports one writer at a time. Nothing is ever deleted: ``StoredTable.superseded`` lists
the directories that storage lifecycle policies may remove.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from driftmill.functions.columns import quoted
from driftmill.session import collect_bounded, scratch_path
from driftmill.sources.files import Files
from driftmill.sources.tables import read_table

# Name of the load that holds a table's initial rows.
INITIAL_LOAD = "opening"
# Compaction requires at least COMPACT_FOLDERS of the latest directories, each under SMALL_BYTES.
COMPACT_FOLDERS = 16
SMALL_BYTES = 64 * 1024 * 1024

_EDITION = "_edition"
_LOAD = "_load"
_ORIGIN = "_origin"
_MARKER, _CONTENTS = "_COMPLETE", "_LOADS.json"
_WHOLE, _PART, _MERGED = "whole", "part", "merged"


def _number(folder: str) -> int:
    return int(folder.rpartition(f"{_EDITION}=")[2].partition("-")[0])


def _first_write_number(folder: str) -> int:
    """Return the version number of the earliest write that a directory covers."""
    return int(folder.split("-")[-2]) if folder.endswith(_MERGED) else _number(folder)


class VersionedDirectory:
    """A directory of numbered versions, each visible to readers only once committed."""

    def __init__(self, fs: Files, path: str) -> None:
        self._files, self._path = fs, path

    @contextmanager
    def new(self, tag: str = _WHOLE) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        versions = self._started()
        next_version = _number(versions[-1]) + 1 if versions else 1
        folder = (
            f"{self._path}/{_EDITION}={next_version:09d}-{uuid.uuid4().hex[:8]}-{tag}"
        )
        yield folder
        self._files.create(f"{folder}/{_MARKER}")

    def published(self) -> Iterator[str]:
        """Yield committed directories, newest first, skipping those compacted into a later one."""
        compacted_from = math.inf
        for folder in (f"{self._path}/{name}" for name in reversed(self._started())):
            if _number(folder) < compacted_from and self._files.exists(
                f"{folder}/{_MARKER}"
            ):
                yield folder
                if folder.endswith(_MERGED):
                    compacted_from = _first_write_number(folder)

    def current(self) -> str:
        """Return the latest committed directory."""
        if (folder := next(self.published(), None)) is None:
            raise FileNotFoundError(f"nothing has been published in {self._path}")
        return folder

    def _started(self) -> list[str]:
        return [
            name
            for name in self._files.children(self._path)
            if name.startswith(_EDITION)
        ]


class StoredTable:
    """A table with a declared schema and optional read-only initial rows stored elsewhere.

    Columns added to the schema later are read as null for previously written rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        opening: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._opening = opening
        self._files = Files(spark)
        self._editions = VersionedDirectory(self._files, path)

    def exists(self) -> bool:
        """Return whether the table has initial rows or any committed write, even an empty one."""
        return self._opening is not None or any(self._editions.published())

    def ensure(self) -> StoredTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self.read())
        return self

    def add_missing_columns(self) -> list[str]:
        """Add declared columns that are missing from the stored schema and return their names.

        No rows are rewritten. An empty load records the evolved schema for ``mergeSchema`` readers.
        """
        paths = list(filter(None, self.ensure()._live_loads().values()))
        stored_columns = [] if self._opening is None else self._opening.columns
        stored_columns += (
            self.spark.read.parquet(*paths, mergeSchema=True).columns if paths else []
        )
        missing = [name for name in self.schema.names if name not in stored_columns]
        if missing:
            self.append(self.read([]), f"{len(self.schema)}-columns")
        return missing

    def loads(self) -> list[str]:
        """Return the names of the active loads, ordered by first write."""
        return list(self._live_loads())

    def has_held(self, load: str) -> bool:
        """Return whether ``load`` was ever committed, even if the table was later overwritten."""
        return any(
            load in self._loads_in(folder) for folder in self._editions.published()
        )

    def highest(self, *columns: str, default: Any = None) -> list:
        """Return each column's high-water mark, or ``default`` for each if the table is empty.

        The columns must increase monotonically across loads, since the scan stops at the latest
        non-empty load regardless of the table's history.
        """
        for load in reversed(self.loads()):
            max_values = self.read([load]).agg(*map(F.max, columns)).first()
            if max_values[0] is not None:
                return list(max_values)
        return [default] * len(columns)

    def read(self, loads: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given loads, unaffected by later writes."""
        return self._read_labelled(loads).drop(_LOAD, _EDITION)

    def append(self, rows: DataFrame, load: str | Column) -> None:
        """Write ``rows`` as a load, replacing any existing load with the same name.

        Columns are matched by name. Pass a column of load names to write several loads atomically.
        """
        with self._editions.new(_PART) as folder:
            self._write(rows, load, folder)

    def replace(self, rows: DataFrame, load: str | Column = _WHOLE) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        with self._editions.new(_WHOLE) as folder:
            self._write(rows, load, folder)

    def seed_if_empty(self, rows: DataFrame) -> bool:
        """Write ``rows`` only if the table is empty, and return whether they were written."""
        is_empty = self.read().isEmpty()
        if is_empty:
            self.replace(rows)
        return is_empty

    def update(
        self,
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
        regroup: Column | None = None,
    ) -> bool:
        """Apply ``transform`` to loads with a row matching ``condition``; return whether any match.

        Other loads are not rewritten. ``regroup`` assigns the rewritten rows to new loads.
        """
        matched_df = self._read_labelled(None).where(condition).select(_LOAD).distinct()
        active_loads = set(self.loads())
        loads = {
            row[_LOAD]
            for row in collect_bounded(matched_df, len(active_loads), "touched loads")
        }
        if not loads:
            return False
        updated_df = transform(self._read_labelled(loads))
        with self._editions.new(_PART) as folder:
            self._write(updated_df, col(_LOAD) if regroup is None else regroup, folder)
            written_loads = set(self._loads_in(folder))
            if conflicts := (written_loads - loads) & active_loads:
                raise ValueError(
                    f"the update would replace untouched loads: {sorted(conflicts)}"
                )
            for empty_load in loads - written_loads:
                self._files.make_folder(f"{folder}/{_LOAD}={empty_load}")
        return True

    def compact(self, order_by: str | None = None) -> bool:
        """Compact the latest small directories if there are enough; return whether compaction ran.

        Rows and load names are preserved. Sorting by ``order_by`` lets selective lookups on that
        key skip most files and pages. Must not run concurrently with another write.
        """
        delta_dirs = [
            folder for folder in self._in_force() if not folder.endswith(_WHOLE)
        ]
        if len(delta_dirs) < COMPACT_FOLDERS:
            return False
        small_dirs = list(
            takewhile(lambda folder: self._files.size(folder) < SMALL_BYTES, delta_dirs)
        )
        # Concurrent writes can share a version number and must be compacted together or not at all.
        excluded_versions = set(map(_number, delta_dirs[len(small_dirs) :]))
        small_dirs = [
            folder for folder in small_dirs if _number(folder) not in excluded_versions
        ]
        if len(small_dirs) < COMPACT_FOLDERS:
            return False
        loads = list(
            {
                load: None
                for folder in reversed(small_dirs)
                for load in self._loads_in(folder)
            }
        )
        df = self._read_labelled(loads).withColumnRenamed(_LOAD, _ORIGIN).drop(_EDITION)
        df = df.orderBy(order_by) if order_by else df.hint("rebalance")
        with self._editions.new(
            f"{_first_write_number(small_dirs[-1])}-{_MERGED}"
        ) as folder:
            df.write.parquet(f"{folder}/{_LOAD}={_MERGED}")
            self._files.write_json(f"{folder}/{_CONTENTS}", loads)
        return True

    def superseded(self) -> list[str]:
        """List load directories that new readers no longer use. Must not run during a write."""
        active_paths = set(self._live_loads().values())
        folders = (f"{self.path}/{name}" for name in self._files.children(self.path))
        paths = (
            f"{folder}/{name}"
            for folder in folders
            for name in self._files.children(folder)
        )
        return [
            path for path in paths if f"/{_LOAD}=" in path and path not in active_paths
        ]

    def _loads_in(self, folder: str) -> dict[str, str]:
        if folder.endswith(_MERGED):
            loads = self._files.read_json(f"{folder}/{_CONTENTS}")
            return dict.fromkeys(loads, f"{folder}/{_LOAD}={_MERGED}")
        names = (
            name
            for name in self._files.children(folder)
            if name.startswith(f"{_LOAD}=")
        )
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}

    def _in_force(self) -> Iterator[str]:
        """Yield committed directories, newest first, up to and including the last overwrite."""
        for folder in self._editions.published():
            yield folder
            if folder.endswith(_WHOLE):
                return

    def _live_loads(self) -> dict[str, str | None]:
        """Map each active load to its latest directory, or to ``None`` for the initial rows."""
        active: dict[str, str | None] = (
            {} if self._opening is None else {INITIAL_LOAD: None}
        )
        for folder in reversed(list(self._in_force())):
            if folder.endswith(_WHOLE):
                active.clear()
            active.update(self._loads_in(folder))
        return active

    def _read_labelled(self, loads: Collection[str] | None) -> DataFrame:
        return self._scan(loads)

    def _scan(self, loads: Collection[str] | None) -> DataFrame:
        """Read all stored rows of the given loads, with load and version metadata columns."""
        active = self._live_loads()
        selected = (
            active
            if loads is None
            else {load: active[load] for load in loads if load in active}
        )
        dfs = []
        if paths := sorted(set(filter(None, selected.values()))):
            schema = StructType(list(self.schema))
            for metadata_column in (_ORIGIN, _EDITION, _LOAD):
                schema.add(metadata_column, "string")
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            for folder in {path.rpartition("/")[0] for path in paths}:
                if folder.endswith(_MERGED):
                    df = df.where(self._is_wanted(folder, selected))
            dfs.append(
                self._conform(df, f"coalesce({_ORIGIN}, {_LOAD}) {_LOAD}", _EDITION)
            )
        metadata_exprs = f"'{INITIAL_LOAD}' AS {_LOAD}", f"'' AS {_EDITION}"
        if None in selected.values():
            dfs.append(self._conform(self._opening, *metadata_exprs))
        if not dfs:
            return self._conform(self.spark.range(0).limit(0).select(), *metadata_exprs)
        return dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])

    def _is_wanted(
        self, compacted_dir: str, selected: Mapping[str, str | None]
    ) -> Column:
        """Build a predicate excluding superseded or unselected loads in a compacted directory."""
        compacted_loads = self._loads_in(compacted_dir)
        included = {
            load for load, path in compacted_loads.items() if selected.get(load) == path
        }
        is_other_version = col(_EDITION) != compacted_dir.rpartition("=")[2]
        if 2 * len(included) < len(compacted_loads):
            return is_other_version | col(_ORIGIN).isin(included)
        return is_other_version | ~col(_ORIGIN).isin(compacted_loads.keys() - included)

    def _conform(self, rows: DataFrame, *extra: str) -> DataFrame:
        """Cast and reorder columns to match the table schema, filling missing ones with null."""
        quoted_columns = {name: quoted(name) for name in rows.columns}
        casts = [
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) "
            f"AS {quoted(field.name)}"
            for field in self.schema
        ]
        return rows.selectExpr(*casts, *extra)

    def _write(self, rows: DataFrame, load: str | Column, folder: str) -> None:
        if missing := sorted(set(self.schema.names) - set(rows.columns)):
            raise ValueError(
                f"the rows for {self.path} lack the columns {', '.join(missing)}"
            )
        if isinstance(load, Column):
            output_df = self._conform(rows.withColumn(_LOAD, load), _LOAD)
            output_df.write.partitionBy(_LOAD).parquet(folder)
        elif re.fullmatch(r"[A-Za-z0-9_.-]+", load):
            self._conform(rows).write.parquet(f"{folder}/{_LOAD}={load}")
        else:
            raise ValueError(f"{load!r} cannot be used as the name of a load")


class KeyedTable(StoredTable):
    """A merge-on-read table in which each row supersedes earlier rows with the same key.

    Write cost scales with the size of the change, not the table. Keys must be unique per write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        opening: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path, schema, opening)
        self.key = key

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace entire rows by key. The operation is atomic and idempotent.

        The table is rewritten once many delta loads have accumulated and hold at least as many rows
        as the base load, which keeps amortized write amplification constant.
        """
        if len(self.loads()) < 2 and self.seed_if_empty(rows):
            return
        self.append(rows, f"changes-{uuid.uuid4().hex}")
        if len(list(self._in_force())) > COMPACT_FOLDERS:
            base_load, *delta_loads = self.loads()
            if self._scan(delta_loads).count() >= self._scan([base_load]).count():
                self.replace(self.read())
            self.compact()

    def _read_labelled(self, loads: Collection[str] | None) -> DataFrame:
        df, active = self._scan(loads), self._live_loads()
        versions = {load: _number(path) if path else 0 for load, path in active.items()}
        base_version = min(versions.values(), default=0)
        if delta_loads := [
            load for load, version in versions.items() if version > base_version
        ]:
            delta_df = self._scan(delta_loads).selectExpr(
                f"{self.key} AS _key", f"{_EDITION} AS _newer"
            )
            is_superseded = expr(f"{self.key} = _key AND {_EDITION} < _newer")
            return df.join(delta_df, is_superseded, "left_anti")
        return df


class Warehouse:
    """The root directory for one job's tables and models.

    ``opening`` maps table names to their initial rows, so a job can extend an existing table of any
    size without copying or modifying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        opening: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self._opening = dict(opening or {})

    @classmethod
    def scratch(
        cls, spark: SparkSession, data_dir: str = "", *continued: str
    ) -> Warehouse:
        """Create a warehouse in the shared directory, initialized from the named source tables."""
        initial_tables = {name: read_table(spark, data_dir, name) for name in continued}
        return cls(spark, scratch_path(spark, "warehouse"), initial_tables)

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def opening(self, name: str) -> DataFrame | None:
        """Return the named table's initial rows, or ``None`` if none were provided."""
        return self._opening.get(name)

    def table(self, name: str, schema: str) -> StoredTable:
        """Return the named table. A table with no data yet reads as empty."""
        return StoredTable(self.spark, self.path(name), schema, self.opening(name))

    def keyed_table(self, name: str, schema: str, key: str) -> KeyedTable:
        """Return the named table with upsert support on a unique, non-null ``key``."""
        return KeyedTable(self.spark, self.path(name), schema, key, self.opening(name))

    def editions(self, name: str) -> VersionedDirectory:
        """Return a versioned directory for atomically replacing a set of files, such as models."""
        return VersionedDirectory(self.files, self.path(name))
