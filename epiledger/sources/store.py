"""A versioned table store backed by Parquet folders and a commit log.

A case spans five tables, so writes must be atomic across tables. A commit writes new folders with
Spark and then adds one numbered file to ``_commits`` that references them. A reset or compaction
records a full snapshot of the current folders instead, so readers can skip earlier commits. Output
from a job that failed before committing is never read. Files are never modified or deleted, which
also keeps earlier versions readable.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from epiledger.schema import STORE_TABLES, Table
from epiledger.session import run_concurrently
from epiledger.sources.buckets import read_bucketed, write_bucketed
from epiledger.sources.files import FileSystem
from epiledger.sources.outputs import parquet_writer
from epiledger.sources.tables import (
    CaseTables,
    TableFolder,
    conform_to_schema,
    empty_table,
)

DELETED = "is_deleted"

# Pending edits are merged on every read, so the newest are compacted beyond this many folders.
MAX_PENDING_EDITS = 16
_SMALL_EDIT_THRESHOLD_BYTES = 256 << 10

Frames = Mapping[Table, DataFrame]


class CommitConflict(RuntimeError):
    """A concurrent writer committed first. Reopen the store and retry the job."""


def apply_edits(rows: DataFrame, edits: DataFrame, table: Table) -> DataFrame:
    """Apply upserts and deletes to ``rows``. ``edits`` must have at most one row per key."""
    unchanged_df = rows.join(edits.select(*table.key), table.key, "left_anti")
    return unchanged_df.union(
        edits.filter(~col(DELETED).eqNullSafe(True)).select(*table.columns)
    )


def _build_edit_schema(table: Table) -> Table:
    return Table(table.name, f"{table.ddl}, {DELETED} boolean", key_size=table.key_size)


def _build_commit_entry(
    table: Table,
    buckets: int | None,
    rows: Sequence[str] = (),
    edits: Sequence[str] = (),
    kept: tuple[int, int] = (0, 0),
) -> dict:
    """Build a table's commit log entry.

    ``kept`` is the number of existing row and edit folders to retain ahead of the new ones.
    """
    return {
        "columns": " ".join(table.ddl.split()),
        "key_size": table.key_size,
        "bucketed": table.bucketed,
        "partitioned_by": table.partitioned_by,
        "buckets": buckets,
        "kept": kept,
        "rows": list(rows),
        "edits": list(edits),
    }


class Store(CaseTables):
    """A snapshot of the store at ``root`` as of ``version`` (the latest by default).

    All reads through one instance are consistent. The snapshot advances only through the
    instance's own commits and ``catch_up``.
    """

    layout = STORE_TABLES

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self.version = 0
        self._tables: dict[str, dict] = {}
        # Job metadata stored with each commit: ID counters and progress.
        self.state: Mapping[str, Any] = {}
        self.catch_up(version)

    @property
    def buckets(self) -> int:
        """The case tables' bucket count; defaults to one per core of the first job to write one."""
        return self.state.get("buckets") or self.spark.sparkContext.defaultParallelism

    def catch_up(self, version: int | None = None) -> None:
        """Advance the snapshot to ``version`` (the latest by default)."""
        commits = []
        target_version = self._latest_version() if version is None else version
        for commit_version in range(target_version, self.version, -1):
            commits.append(
                (
                    commit_version,
                    json.loads(
                        self._files.read_text(self._commit_path(commit_version))
                    ),
                )
            )
            if not commits[-1][1].get("partial"):
                break
        for commit_version, commit in reversed(commits):
            self._apply(commit_version, commit)

    def read(self, table: Table) -> DataFrame:
        row_folders, edit_folders = self._folders(table)
        if row_folders and (buckets := self._buckets_of(table)):
            folder_names = [folder.rpartition("/")[2] for folder in row_folders]
            base_df = read_bucketed(
                self.spark, table, f"{self.root}/{table.name}", folder_names, buckets
            )
        else:
            base_df = self._scan(table, row_folders)
        return (
            apply_edits(base_df, self._latest_edits(table, edit_folders), table)
            if edit_folders
            else base_df
        )

    def written_tables(self) -> list[Table]:
        """Return all committed tables, including the jobs' auxiliary tables."""
        option_keys = ("key_size", "bucketed", "partitioned_by")
        return [
            Table(
                name,
                entry["columns"],
                **{key: entry[key] for key in option_keys if key in entry},
            )
            for name, entry in self._tables.items()
        ]

    def changed_in(self, table: Table) -> int:
        """Return the version that last changed the table's rows, or 0. Ignores compactions."""
        return self._tables.get(table.name, {}).get("version", 0)

    def commit(
        self,
        *,
        append: Frames | None = None,
        merge: Frames | None = None,
        replace: Frames | None = None,
        state: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically update multiple tables and the job state.

        ``append`` inserts rows with new keys and ``replace`` overwrites a whole table. ``merge``
        takes one row per key and upserts it, or deletes the key if the optional ``is_deleted``
        column is true. A merge writes only the edits, regardless of table size.
        """
        write_modes = (
            (self._append, append),
            (self._merge, merge),
            (self._replace, replace),
        )
        tasks = [
            (table.name, partial(write, table, df))
            for write, frames in write_modes
            for table, df in (frames or {}).items()
        ]
        if len(dict(tasks)) < len(tasks):
            raise ValueError("A commit changes each table in one way only.")
        self._publish(self._run(dict(tasks)), state or {}, is_partial=True)

    def compact(self, *tables: Table, buckets: int | None = None) -> None:
        """Rewrite tables fragmented by many commits, without changing their contents.

        ``buckets`` sets the bucket count for these tables and for any created later.
        """
        tasks = {
            t.name: partial(self._replace, t, self.read(t), buckets) for t in tables
        }
        entries = self._tables | self._run(tasks)
        for table in tables:
            entries[table.name]["version"] = self.changed_in(table)
        self._publish(entries, {**self.state, "buckets": buckets or self.buckets})

    def reset(self, frames: Frames, buckets: int | None = None) -> None:
        """Reinitialise the store from ``frames``, dropping all other tables and all state."""
        tasks = {
            t.name: partial(self._replace, t, df, buckets) for t, df in frames.items()
        }
        state = {"generation": self.version + 1, "buckets": buckets or self.buckets}
        self._publish(self._run(tasks), state)

    def reset_to(self, paths: Mapping[Table, str]) -> None:
        """Reinitialise the store as a shallow clone of existing Parquet tables.

        The source paths are never written to. The tables are not bucketed until compacted.
        """
        entries = {
            table.name: _build_commit_entry(
                table, None, [FileSystem(self.spark, path).qualify(path)]
            )
            for table, path in paths.items()
        }
        self._publish(entries, {"generation": self.version + 1})

    def write_folder(
        self, table: Table, df: DataFrame, buckets: int | None = None
    ) -> str:
        """Write ``df`` to a new, uncommitted folder and return its path relative to the root."""
        folder = f"{table.name}/commit={self.version + 1:08d}-{uuid4().hex[:12]}"
        conformed_df = conform_to_schema(df, table)
        path = f"{self.root}/{folder}"
        if buckets:
            write_bucketed(conformed_df, table, path, buckets)
        elif DELETED in table.columns:
            # Edits are compacted by size on disk; stronger compression makes large ones look small.
            conformed_df.write.parquet(path)
        else:
            parquet_writer(conformed_df).save(path)
        return folder

    def _run(self, tasks: Mapping[str, partial]) -> dict[str, dict]:
        return dict(zip(tasks, run_concurrently(self.spark, tasks.values())))

    def _append(self, table: Table, rows: DataFrame) -> dict:
        buckets, (row_folders, edit_folders) = self._buckets_of(table), self._folders(
            table
        )
        new_folder = self.write_folder(table, rows, buckets)
        return _build_commit_entry(
            table, buckets, [new_folder], kept=(len(row_folders), len(edit_folders))
        )

    def _replace(
        self, table: Table, rows: DataFrame, buckets: int | None = None
    ) -> dict:
        buckets = buckets or self.buckets if table.bucketed else None
        return _build_commit_entry(
            table, buckets, [self.write_folder(table, rows, buckets)]
        )

    def _merge(self, table: Table, edits: DataFrame) -> dict:
        row_folders, edit_folders = self._folders(table)
        num_retained = self._edits_to_keep(edit_folders)
        compacted_df = self._latest_edits(table, edit_folders[num_retained:], edits)
        new_folder = self.write_folder(_build_edit_schema(table), compacted_df)
        return _build_commit_entry(
            table,
            self._buckets_of(table),
            edits=[new_folder],
            kept=(len(row_folders), num_retained),
        )

    def _edits_to_keep(self, edit_folders: list[str]) -> int:
        """Return how many of the oldest edit folders to exclude from compaction.

        A folder above the small-edit threshold is rewritten only when the newer folders add up to
        at least its size, so small batches never incur the cost of rewriting a large earlier one.
        """
        if len(edit_folders) < MAX_PENDING_EDITS:
            return len(edit_folders)
        sizes = [self._files.size(f"{self.root}/{folder}") for folder in edit_folders]
        for index, size in enumerate(sizes):
            if size <= max(sum(sizes[index + 1 :]), _SMALL_EDIT_THRESHOLD_BYTES):
                return index
        return len(edit_folders) - 1

    def _folders(self, table: Table) -> tuple[list[str], list[str]]:
        entry = self._tables.get(table.name, {})
        return entry.get("rows", []), entry.get("edits", [])

    def _buckets_of(self, table: Table) -> int | None:
        """Return the table's bucket count, which its first folder sets for all later ones."""
        if self._folders(table)[0]:
            return self._tables[table.name].get("buckets")
        return self.buckets if table.bucketed else None

    def _publish(
        self, tables: dict, state: Mapping[str, Any], is_partial: bool = False
    ) -> None:
        commit = {"partial": is_partial, "tables": tables, "state": dict(state)}
        if any(entry.get("buckets") for entry in tables.values()):
            commit["state"].setdefault("buckets", self.buckets)
        if not self._files.create_text(
            self._commit_path(self.version + 1), json.dumps(commit)
        ):
            raise CommitConflict(f"{self.root} has moved past version {self.version}.")
        self._apply(self.version + 1, commit)

    def _apply(self, version: int, commit: dict) -> None:
        if not commit.get("partial"):
            self._tables, self.state = {}, {}
        for name, change in commit["tables"].items():
            entry = {"version": version, **change}
            for folder_type, num_retained in zip(
                ("rows", "edits"), entry.pop("kept", (0, 0))
            ):
                entry[folder_type] = (
                    self._tables.get(name, {}).get(folder_type, [])[:num_retained]
                    + entry[folder_type]
                )
            self._tables[name] = entry
        self.state, self.version = {**self.state, **commit["state"]}, version

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        paths = [
            folder if ":" in folder else f"{self.root}/{folder}" for folder in folders
        ]
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def _latest_edits(
        self, table: Table, folders: list[str], *new_edits: DataFrame
    ) -> DataFrame:
        edit_schema = _build_edit_schema(table)
        edit_dfs = [self._scan(edit_schema, [folder]) for folder in folders]
        edit_dfs += [conform_to_schema(edits, edit_schema) for edits in new_edits]
        if len(edit_dfs) == 1:
            return edit_dfs[0]
        sequenced_dfs = (
            edits.withColumn("turn", lit(seq)) for seq, edits in enumerate(edit_dfs)
        )
        latest_values = (
            expr(f"max_by({name}, turn) AS {name}") for name in edit_schema.values
        )
        all_edits_df = reduce(DataFrame.union, sequenced_dfs)
        return all_edits_df.groupBy(xxhash64(*table.key), *table.key).agg(
            *latest_values
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by galloping search. Versions are contiguous, so no listing is needed."""
        version, step = self.version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def open_tables(spark: SparkSession, location: str) -> CaseTables:
    """Open ``location`` as a store if it has commits, otherwise as a folder of Parquet tables."""
    store = Store(spark, location)
    return store if store.version else TableFolder(spark, location)
