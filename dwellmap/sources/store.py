"""Partitioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a partition before its replacement is in place, and cannot
atomically record which input was processed. Here every write goes to a new directory, and a small
JSON manifest then records the active directories together with the job's progress::

    <root>/<table>/write=<id>/<partition column>=<value>/*.parquet
    <root>/commits/<millions>/<thousands>/<version>.json

Changes are appended as deltas and merged on read, so write cost is proportional to the change.
A run that stops before committing leaves only orphaned directories that readers ignore. A store
supports one writer at a time. It never deletes data written by another run;
:meth:`Store.unused_folders` lists the directories that can be cleaned up.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from dwellmap.operators.lookup import materialize_lookup, broadcast_if_small
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.scratch import materialize
from dwellmap.sources.tables import write_partitioned

Transform = Callable[[DataFrame], DataFrame]

DEFAULT_BUCKETS = 8
# Partitions with more deltas than this are compacted to limit the number of small files.
MAX_FOLDERS_PER_PARTITION = 24

# The second pattern supports legacy stores, which kept all commits in a single directory.
_COMMIT_GLOB_PATTERNS = (["???", "???", "*.json"], ["*.json"])

# In a revisable table, 1 or null marks an insert and -1 marks a retraction.
_SIGN_COLUMN = "_sign"

_written_by_this_run: set[str] = set()


@dataclass(frozen=True)
class Table:
    """A table definition, partitioned by a date column or, if ``bucketed``, by the hash of a key.

    A partition is the unit of rewriting, not of parallelism: a large one has many files. If
    ``combine`` is set, appending combined rows is an upsert. It must reduce rows to one per key and
    be associative and commutative. A ``revisable`` table holds distinct rows that can be retracted.
    """

    name: str
    ddl: str
    partition_by: str
    bucketed: bool = False
    combine: Transform | None = None
    revisable: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The table schema, parsed from the DDL."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self.schema.fieldNames()

    @property
    def partition_column(self) -> str:
        """The column used to partition the table on disk."""
        return "bucket" if self.bucketed else self.partition_by

    @cached_property
    def file_schema(self) -> StructType:
        """The schema of the data files, including the sign column for revisable tables."""
        return (
            StructType.fromDDL(f"{self.ddl}, {_SIGN_COLUMN} bigint")
            if self.revisable
            else self.schema
        )

    def settle(self, deltas_df: DataFrame) -> DataFrame:
        """Merge deltas from multiple writes by applying retractions or ``combine``, if configured."""
        if self.revisable:
            net_sign = F.sum(coalesce(_SIGN_COLUMN, lit(1))).alias(_SIGN_COLUMN)
            return (
                deltas_df.groupBy(self.columns)
                .agg(net_sign)
                .filter(col(_SIGN_COLUMN) != 0)
            )
        return self.combine(deltas_df) if self.combine else deltas_df


class Store:
    """The latest committed snapshot under ``root``, plus this instance's uncommitted changes.

    ``progress`` is a job-defined JSON record of the processed input. :meth:`commit` saves it
    atomically with the tables, so the two stay consistent. ``buckets`` applies only to a new
    store; an existing store keeps its bucket count.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self._spark = spark
        self._files = FileSystem(spark)
        self._root = root
        self._state = {
            "version": 0,
            "buckets": buckets,
            "tables": {},
            "progress": {},
            "counters": {},
        }
        commit_paths = (
            self._files.last_file(f"{root}/commits", patterns)
            for patterns in _COMMIT_GLOB_PATTERNS
        )
        if latest_commit := next(filter(None, commit_paths), None):
            self._state = json.loads(self._files.read_text(latest_commit))
        self.progress: dict = self._state["progress"]

    @property
    def counters(self) -> dict[str, int]:
        """Line counts by outcome, accumulated across all commits."""
        return dict(self._state["counters"])

    def count(self, counts: Mapping[str, int]) -> None:
        """Increment the counters by ``counts``."""
        self._state["counters"] = dict(Counter(self.counters) + Counter(counts))

    def claim(self, days: Iterable[date]) -> list[date]:
        """Return the unprocessed input days; the next commit marks them as processed."""
        processed_days = self.progress.setdefault("folders", [])
        pending_days = sorted(
            {day for day in days if day.isoformat() not in processed_days}
        )
        processed_days.extend(day.isoformat() for day in pending_days)
        return pending_days

    def claim_step(self, name: str) -> bool:
        """Return whether a one-time step is still pending; the next commit marks it as completed."""
        completed_steps = self.progress.setdefault("steps", [])
        if name in completed_steps:
            return False
        completed_steps.append(name)
        return True

    def pin(self, name: str, value: object) -> None:
        """Record a setting that the stored data depends on, and raise if it later changes."""
        json_value = json.loads(json.dumps(value))
        if (stored_value := self.progress.setdefault(name, json_value)) != json_value:
            raise ValueError(
                f"{self._root} was built with {name} {stored_value}, not {json_value}"
            )

    def partitions_of(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the distinct partition values (dates or bucket numbers) of ``rows``."""
        partitions_df = self._partitioned(table, rows).select(
            col(table.partition_column).cast("string")
        )
        return sorted(value for (value,) in partitions_df.distinct().collect())

    def read(
        self,
        table: Table,
        partitions: Iterable[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to the given ``partitions`` and ``keys``.

        If ``keys`` has a broadcast hint, the stored rows are filtered before any shuffle.
        """
        partition_dirs = self._folders(table)
        selected_dirs = [
            partition_dirs.get(value, [])
            for value in (partition_dirs if partitions is None else partitions)
        ]
        df = self._scan(
            table, [folder for folders in selected_dirs for folder in folders]
        )
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        if any(len(folders) > 1 for folders in selected_dirs):
            df = table.settle(df)
        return df.select(table.columns)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them, read back from the newly written files."""
        return self._append(table, rows.withColumn(_SIGN_COLUMN, lit(1))).select(
            table.columns
        )

    def unknown_rows(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the distinct rows that are not already in the table."""
        rows = rows.select(table.columns).distinct()
        if not self._folders(table):
            return rows
        rows = materialize(rows)
        existing_df = self.read(
            table, self.partitions_of(table, rows), broadcast_if_small(rows)
        )
        return rows.join(existing_df, table.columns, "left_anti")

    def append_new(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append and return the distinct rows that are not already in the table."""
        return self.append(table, self.unknown_rows(table, rows))

    def revise(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Replace existing rows of a revisable table with new ones, writing only the difference.

        Returns the inserted rows.
        """
        retractions_df = old_df.select(*table.columns, lit(-1).alias(_SIGN_COLUMN))
        changes_df = table.settle(
            retractions_df.union(new_df.select(*table.columns, lit(1)))
        )
        return (
            self._append(table, changes_df)
            .filter(col(_SIGN_COLUMN) > 0)
            .select(table.columns)
        )

    def replace(
        self, table: Table, rows: DataFrame, partitions: Iterable[str]
    ) -> DataFrame:
        """Overwrite the given partitions with ``rows`` and return them, as :meth:`append` does."""
        partition_dirs = self._folders(table)
        for value in partitions:
            partition_dirs.pop(value, None)
        return self.append(table, rows)

    def merge(self, table: Table, changes: DataFrame, combine: Transform) -> None:
        """Upsert by rewriting the affected partitions (copy-on-write), for read-heavy tables.

        ``combine`` reduces the union of the changes and the existing rows to one row per key.
        """
        affected_partitions = []
        if partition_dirs := self._folders(table):
            changes = materialize(changes)
            affected_partitions = [
                value
                for value in self.partitions_of(table, changes)
                if value in partition_dirs
            ]
        if affected_partitions:
            changes = combine(
                self.read(table, affected_partitions).unionByName(changes)
            )
        self.replace(table, changes, affected_partitions)

    def refresh(
        self, table: Table, source: Table, keys: DataFrame, transform: Transform
    ) -> None:
        """Incrementally refresh a revisable table derived from ``source`` for the changed ``keys``.

        Both tables must be partitioned the same way, by one of the key columns.
        """
        keys = materialize_lookup(keys.distinct())
        affected_partitions = self.partitions_of(table, keys)
        self.revise(
            table,
            self.read(table, affected_partitions, keys),
            transform(self.read(source, affected_partitions, keys)),
        )

    def commit(self) -> None:
        """Atomically publish all changes. Fails if another writer has committed concurrently."""
        version = self._state["version"] + 1
        staging_path = f"{self._root}/commits/drafts/{uuid4().hex}"
        self._files.write_text(
            staging_path, json.dumps({**self._state, "version": version}, indent=1)
        )
        commit_id = f"{version:09d}"
        self._files.publish(
            staging_path,
            f"{self._root}/commits/{commit_id[:3]}/{commit_id[3:6]}/{commit_id}.json",
        )
        self._state["version"] = version

    def unused_folders(self) -> list[str]:
        """List superseded or never-committed directories, for retention cleanup between runs."""
        referenced_dirs = {
            f"{name}/{folder}"
            for name, partitions in self._state["tables"].items()
            for folders in partitions.values()
            for folder in folders
        }
        existing_dirs = self._files.matching(self._root, "*/write=*/*=*")
        return [
            f"{self._root}/{folder}"
            for folder in existing_dirs
            if folder not in referenced_dirs
        ]

    def discard_superseded(self) -> None:
        """Delete the unreferenced directories written by the current run. Call after a commit."""
        for folder in _written_by_this_run.intersection(self.unused_folders()):
            self._files.discard(folder)
            _written_by_this_run.remove(folder)

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._state["tables"].setdefault(table.name, {})

    def _partitioned(self, table: Table, rows: DataFrame) -> DataFrame:
        if not table.bucketed:
            return rows
        return rows.withColumn(
            "bucket", pmod(xxhash64(table.partition_by), self._state["buckets"])
        )

    def _append(self, table: Table, rows: DataFrame) -> DataFrame:
        new_dirs = self._write(table, rows)
        partitions = self._folders(table).values()
        partitions_to_compact = [
            folders
            for folders in partitions
            if len(folders) > MAX_FOLDERS_PER_PARTITION
        ]
        if deltas := [
            delta
            for folders in partitions_to_compact
            for delta in self._take_deltas(table, folders)
        ]:
            self._write(table, table.settle(self._scan(table, deltas)))
        return self._scan(table, new_dirs)

    def _take_deltas(self, table: Table, folders: list[str]) -> list[str]:
        """Pop the newest deltas for compaction, skipping old ones larger than all later ones combined."""
        sizes = [
            self._files.total_bytes(f"{self._root}/{table.name}/{folder}")
            for folder in folders
        ]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])), 0
        )
        deltas, folders[start_index:] = folders[start_index:], []
        return deltas

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        path = f"{self._root}/{table.name}/{write_dir}"
        write_partitioned(
            self._partitioned(table, rows.to(table.file_schema)),
            path,
            table.partition_column,
        )
        new_dirs = [f"{write_dir}/{name}" for name in self._files.matching(path, "*=*")]
        for folder in new_dirs:
            self._folders(table).setdefault(folder.rpartition("=")[2], []).append(
                folder
            )
            _written_by_this_run.add(f"{self._root}/{table.name}/{folder}")
        return new_dirs

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = table.file_schema
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        base_path = f"{self._root}/{table.name}"
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            schema.names
        )
