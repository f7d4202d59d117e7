"""Versioned storage (`Books`) for every table that the jobs read or maintain.

Jobs write plain Parquet to new directories, then commit a small JSON manifest listing each
table's directories. Payouts, lodgement references and the run record therefore become visible
atomically, and committed data is never rewritten or deleted.

    <root>/data/<table>/<id>/     Parquet written by one step of one job
    <root>/commits/<n>.json       manifest of the directories and metadata at version n
    <root>/log/<n>/               audit log batch n, written independently of commits

The ledger is tracked in parts, so daily settlement reads and writes only unsettled rows:
directories read for their settled rows, directories read for their unsettled rows, and streamed
rows that the feed stream may still update.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillbook.errors import BooksError
from tillbook.schemas import AUDIT_LOG, INPUT_TABLES, LEDGER, Table, build_schema
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import scratch_path, scratch_scope
from tillbook.sources.tables import (
    blank_to_null,
    conform_to_schema,
    require_schema,
    scan_table,
    split_files,
    write_table,
)

STREAMED_LEDGER = Table("ledger_streamed", LEDGER.schema, key=("transaction_nr",))

_SETTLED_PART = "ledger_settled"
_OPEN_PART = "ledger_open"
# Both predicates use the raw stored value so they can be pushed down to the Parquet scan.
_IS_SETTLED = "lodge_ref != ''"
_IS_OPEN = "lodge_ref IS NULL OR lodge_ref = ''"

# Each upsert adds a merge-on-read layer. At this limit, the next upsert compacts them into one.
_MAX_LAYERS = 8


@dataclass
class _CommitState:
    """Contents of a commit manifest. Parts missing from `folders` fall back to the source data."""

    data_dir: str
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, dict[str, Any]] = field(default_factory=dict)
    listed_log_batches: int = 0


class Books:
    """A consistent snapshot of all tables. Later commits don't affect DataFrames already read."""

    def __init__(
        self, spark: SparkSession, state: _CommitState, root: str | None
    ) -> None:
        self.spark = spark
        self.root = root
        self._state = state

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Books:
        """Open the latest commit at `path`, or a directory of `<table>.parquet` as read-only."""
        fs = HadoopFileSystem(spark, str(path))
        root = fs.absolute(str(path))
        version = _find_latest_version(fs, root)
        if version is None:
            return cls(spark, _CommitState(data_dir=root), root=None)
        return cls(
            spark,
            _CommitState(**json.loads(fs.read_text(_commit_path(root, version)))),
            root,
        )

    def fork(self, root: str | None = None) -> Books:
        """Create a writable shallow clone at `root` or in scratch space. No data is copied."""
        root = root or scratch_path(self.spark, "books")
        state = deepcopy(self._state)
        state.version = state.listed_log_batches = 0
        if log_batches := self._unlisted_log_batches():
            state.folders[AUDIT_LOG.name] = [
                *self._folders(AUDIT_LOG, AUDIT_LOG.name),
                *log_batches,
            ]
        books = Books(
            self.spark, state, HadoopFileSystem(self.spark, root).absolute(root)
        )
        books._publish(state)
        return books

    def supplied_path(self, table: Table) -> str:
        return f"{self._state.data_dir}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the manifest or the source data."""
        if _get_part_names(table)[-1] in self._state.folders:
            return True
        path = self.supplied_path(table)
        return table.supplied and HadoopFileSystem(self.spark, path).exists(path)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as a counter or a job's progress."""
        return self._state.marks.get(name, default)

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the metadata recorded for a table since its last write."""
        return dict(self._state.notes.get(table.name, {}))

    def read(self, table: Table, *, verbatim: bool = False) -> DataFrame:
        """Read a table. `verbatim` keeps empty strings, so string filters can be pushed down."""
        if table == LEDGER:
            df = self._with_streamed(self._read_ledger(_SETTLED_PART, _OPEN_PART))
        else:
            log_batches = self._unlisted_log_batches() if table == AUDIT_LOG else []
            df = _read_folders(
                self.spark, table, [*self._folders(table, table.name), *log_batches]
            )
        return df if verbatim or table.verbatim else blank_to_null(df)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a keyed table that match `keys_df` on some or all key columns.

        The semi join runs before the layers are merged, so only matching rows are merged.
        """
        paths = self._folders(table, table.name)
        if not paths:
            return self.read(table)
        return _merge_layers(self.spark, table, paths, keys_df)

    def open_ledger(self) -> DataFrame:
        """Return ledger rows without a lodgement reference. Settled history is not read."""
        return blank_to_null(self._with_streamed(self._read_ledger(_OPEN_PART)))

    def settled_ledger(self) -> DataFrame:
        """Return ledger rows with a lodgement reference."""
        return blank_to_null(self._read_ledger(_SETTLED_PART))

    def fixed_ledger(self) -> DataFrame:
        """Return the ledger, excluding rows that the feed stream may still update."""
        return blank_to_null(self._read_ledger(_SETTLED_PART, _OPEN_PART))

    def require_writable(self) -> None:
        if self.root is None:
            raise BooksError(
                "supplied tables are read-only; fork them to get writable books"
            )

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Stage writes and commit them atomically, unless the block raises an exception.

        Scratch data created in the block is deleted on exit.
        """
        self.require_writable()
        pending_state = deepcopy(self._state)
        pending_state.version += 1
        with scratch_scope(self.spark):
            yield Change(Books(self.spark, pending_state, self.root))
        self._publish(pending_state)

    def log(self, entries_df: DataFrame) -> DataFrame:
        """Append rows to the audit log immediately, outside any pending commit, and return them."""
        self.require_writable()
        staging_path = f"{self.root}/log/{uuid4().hex}.draft"
        conform_to_schema(entries_df, AUDIT_LOG).write.parquet(staging_path)
        batch_id = self._state.listed_log_batches + len(self._unlisted_log_batches())
        batch_path = f"{self.root}/log/{batch_id}"
        if not HadoopFileSystem(self.spark, self.root).move_if_absent(
            staging_path, batch_path
        ):
            raise BooksError(f"another job is logging to {self.root}")
        return scan_table(self.spark, AUDIT_LOG, batch_path)

    def _unlisted_log_batches(self) -> list[str]:
        names = (
            HadoopFileSystem(self.spark, self.root).names(f"{self.root}/log")
            if self.root
            else []
        )
        batch_ids = range(self._state.listed_log_batches, sum(map(str.isdigit, names)))
        return [f"{self.root}/log/{batch_id}" for batch_id in batch_ids]

    def _folders(self, table: Table, part: str) -> list[str]:
        if part in self._state.folders or not table.supplied:
            return self._state.folders.get(part, [])
        require_schema(self.spark, table, self.supplied_path(table))
        return [self.supplied_path(table)]

    def _read_ledger(self, *parts: str) -> DataFrame:
        """Read one or both ledger parts. Paths shared by both are scanned only once."""
        settled_paths, unsettled_paths = (
            set(self._folders(LEDGER, part) if part in parts else [])
            for part in _get_part_names(LEDGER)
        )
        dfs = [
            scan_table(self.spark, LEDGER, *sorted(paths)).filter(condition)
            for paths, condition in (
                (settled_paths & unsettled_paths, "true"),
                (settled_paths - unsettled_paths, _IS_SETTLED),
                (unsettled_paths - settled_paths, _IS_OPEN),
            )
            if paths
        ]
        return reduce(DataFrame.unionByName, dfs or [scan_table(self.spark, LEDGER)])

    def _with_streamed(self, ledger_df: DataFrame) -> DataFrame:
        if not self._state.folders.get(STREAMED_LEDGER.name):
            return ledger_df
        return ledger_df.unionByName(self.read(STREAMED_LEDGER, verbatim=True))

    def _publish(self, state: _CommitState) -> None:
        fs = HadoopFileSystem(self.spark, self.root)
        staging_path = f"{self.root}/commits/{uuid4().hex}.draft"
        fs.write_text(staging_path, json.dumps(asdict(state), indent=1))
        if not fs.move_if_absent(staging_path, _commit_path(self.root, state.version)):
            raise BooksError(
                f"another job has written to {self.root}; open the books again"
            )
        self._state = state


class Change:
    """Staged writes that are invisible to readers until `Books.change` commits them.

    Use `draft` to read the tables with the uncommitted writes applied.
    """

    def __init__(self, draft: Books) -> None:
        self.draft = draft
        self._state = draft._state

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, filling missing columns with null, and return them as stored."""
        path = self._write(table, conform_to_schema(df, table))
        self._list(table, path, _get_part_names(table))
        return _read_folders(self.draft.spark, table, [path])

    def append_unsettled(self, df: DataFrame) -> DataFrame:
        """Append feed rows to the ledger with a null `lodge_ref`, and return them as stored."""
        path = self._write(LEDGER, conform_to_schema(df.drop("lodge_ref"), LEDGER))
        self._list(LEDGER, path, [_OPEN_PART])
        return scan_table(self.draft.spark, LEDGER, path)

    def replace_unsettled(self, df: DataFrame) -> DataFrame:
        """Replace all unsettled ledger rows with `df`, which may include settled rows."""
        self._state.folders.update({_OPEN_PART: [], STREAMED_LEDGER.name: []})
        return self.append(LEDGER, df)

    def withdraw_files(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Remove files with any row matching `filter_fn` from the manifest, and return their rows.

        For the ledger, only settled rows are removed and returned.
        """
        spark = self.draft.spark
        part = _get_part_names(table)[0]
        paths = self.draft._folders(table, part)
        matched_files, self._state.folders[part] = split_files(
            spark, table, paths, filter_fn
        )
        self._forget_notes(table)
        return scan_table(spark, table, *matched_files).filter(
            _IS_SETTLED if table == LEDGER else "true"
        )

    def clear(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        _require_writable_table(table)
        parts = (
            [*_get_part_names(table), STREAMED_LEDGER.name]
            if table == LEDGER
            else _get_part_names(table)
        )
        self._state.folders.update({part: [] for part in parts})
        self._forget_notes(table)
        if table == AUDIT_LOG:
            self._state.listed_log_batches += len(self.draft._unlisted_log_batches())

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, and return the rows as stored."""
        self.clear(table)
        return self.append(table, df)

    def split(
        self, df: DataFrame, flag_col: str, if_true: Table, if_false: Table
    ) -> None:
        """Overwrite two tables in one pass, routing each row by the boolean column `flag_col`."""
        path = self._new_folder(f"{if_true.name}+{if_false.name}")
        destination = F.when(F.col(flag_col), if_true.name).otherwise(if_false.name)
        df.withColumn("table", destination).drop(flag_col).write.partitionBy(
            "table"
        ).parquet(path)
        partition_dirs = HadoopFileSystem(self.draft.spark, path).names(path)
        for table in (if_true, if_false):
            self.clear(table)
            if f"table={table.name}" in partition_dirs:
                self._list(table, f"{path}/table={table.name}", _get_part_names(table))

    def upsert(self, table: Table, df: DataFrame, withdrawn: str | None = None) -> None:
        """Insert or update one row per key. `withdrawn` names a column that flags keys to delete."""
        if len(self.draft._folders(table, table.name)) >= _MAX_LAYERS:
            self.replace(table, self.draft.read(table, verbatim=True))
        if withdrawn:
            df = conform_to_schema(
                df.withColumnRenamed(withdrawn, "_withdrawn"), table, "_withdrawn"
            )
        else:
            df = conform_to_schema(df, table)
        self._list(table, self._write(table, df), _get_part_names(table))

    def mark(self, name: str, value: Any) -> None:
        """Store a JSON-serialisable value in the commit metadata."""
        self._state.marks[name] = value

    def note(self, table: Table, **metadata: Any) -> None:
        """Record JSON-serialisable metadata for a table. The table's next write invalidates it."""
        self._state.notes[table.name] = self.draft.notes(table) | metadata

    def _forget_notes(self, table: Table) -> None:
        self._state.notes.pop(
            LEDGER.name if table == STREAMED_LEDGER else table.name, None
        )

    def _new_folder(self, label: str) -> str:
        return f"{self.draft.root}/data/{label}/{uuid4().hex}"

    def _write(self, table: Table, df: DataFrame) -> str:
        _require_writable_table(table)
        path = self._new_folder(table.name)
        write_table(df, table, path)
        return path

    def _list(self, table: Table, path: str, parts: Sequence[str]) -> None:
        self._forget_notes(table)
        for part in parts:
            self._state.folders[part] = [*self.draft._folders(table, part), path]


def _commit_path(root: str, version: int) -> str:
    return f"{root}/commits/{version:010d}.json"


def _find_latest_version(fs: HadoopFileSystem, root: str) -> int | None:
    """Find the latest commit version by exponential search, or return None if there are none.

    Versions are contiguous from 0, so no directory listing is needed.
    """

    def is_missing(version: int) -> bool:
        return not fs.exists(_commit_path(root, version))

    if is_missing(0):
        return None
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, key=is_missing) - 1


def _require_writable_table(table: Table) -> None:
    """Reject writes to input tables, since a committed copy would shadow later source updates."""
    if table in INPUT_TABLES:
        raise BooksError(f"{table.name} is an input; change it in the data folder")


def _get_part_names(table: Table) -> list[str]:
    return [_SETTLED_PART, _OPEN_PART] if table == LEDGER else [table.name]


def _read_folders(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    if paths and table.key:
        return _merge_layers(spark, table, paths)
    return scan_table(spark, table, *paths)


def _merge_layers(
    spark: SparkSession,
    table: Table,
    paths: list[str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row per key across layers, dropping keys whose latest is a tombstone."""
    reader = spark.read.schema(build_schema(table.schema, _withdrawn=BooleanType()))
    layers = [
        reader.parquet(path).withColumn("_layer", F.lit(layer_index))
        for layer_index, path in enumerate(paths)
    ]
    df = reduce(DataFrame.unionByName, layers)
    if keys_df is not None:
        df = df.join(keys_df, keys_df.columns, "left_semi")
    if len(layers) > 1:
        value_cols = [name for name in table.columns if name not in table.key]
        latest = F.max_by(F.struct(*value_cols, "_withdrawn"), "_layer").alias(
            "_latest"
        )
        df = df.groupBy(*table.key).agg(latest).select(*table.key, "_latest.*")
    return df.filter("_withdrawn IS NOT TRUE").select(*table.columns)
