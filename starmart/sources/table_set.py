"""Atomic commits across multiple Parquet tables.

Spark commits one directory at a time, so a job that overwrites three tables can fail after two.
Here every write goes to a new directory, and a small versioned manifest, written last, lists the
directories that make up each table::

    orders/3f9c.../part-00000.parquet
    _manifests/000000000007.json

Readers use the latest manifest and never see partial writes. A table set expects a single writer at
a time; a commit based on a stale snapshot is rejected.

Commits never delete files. A job that supersedes data ends with :meth:`TableSet.reclaim`, which
deletes only files that the running application wrote and no longer references.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import conform
from starmart.session import run_in_parallel
from starmart.sources import files

# Number of similarly sized directories that triggers compaction.
FOLDERS_PER_MERGE = 8

# Data directories and manifests created by this application and not yet deleted, per table set.
_created_paths: defaultdict[str, set[str]] = defaultdict(set)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed since the base snapshot was read."""


class MissingTableError(LookupError):
    """Raised when the requested table has never been committed."""


@dataclass(frozen=True)
class Table:
    """A schema and the Parquet directories or files that hold the rows."""

    schema: StructType
    paths: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema, even if it is empty."""
        if self.paths:
            return spark.read.schema(self.schema).parquet(*self.paths)
        nulls = (
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.schema
        )
        return spark.range(0).select(*nulls).limit(0)

    def plus(self, other: "Table") -> "Table":
        """Return a copy of this table with the paths of ``other`` appended."""
        return Table(self.schema, self.paths + other.paths)

    def without(self, other: "Table", spark: SparkSession) -> "Table":
        """Return a copy without ``other``'s paths, listing partly removed directories by file."""
        removed_paths = set(other.paths)
        expanded_dirs = set(map(_parent, removed_paths)).intersection(self.paths)
        uris = Table(self.schema, tuple(expanded_dirs)).read(spark).inputFiles()
        paths = {*self.paths, *map(files.path_of_uri, uris)} - expanded_dirs
        if unknown_paths := removed_paths - paths:
            raise ValueError(
                f"{min(unknown_paths)} is not in the table, or lies in a partition folder"
            )
        return Table(self.schema, tuple(sorted(paths - removed_paths)))


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a table set. ``marks`` are progress counters committed with it."""

    spark: SparkSession
    version: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        if name not in self.tables:
            raise MissingTableError(f"No table {name!r} has been committed")
        return self.tables[name].read(self.spark)


@dataclass(frozen=True)
class Changes:
    """Overwrites and appends to commit atomically, keyed by table name."""

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)


class TableSet:
    """A set of versioned tables under ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify(spark, folder)
        self._drafts: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self.newest_version()
        if not version:
            return Snapshot(self.spark)
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        tables = {
            name: self._decode(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["marks"])

    def newest_version(self) -> int:
        """Return the latest commit version, or 0 if none. Works even if the manifest is corrupt."""
        latest_path = files.last_match(
            self.spark, f"{self.folder}/_manifests/{'[0-9]' * 12}.json"
        )
        return (
            int(latest_path.rpartition("/")[2].removesuffix(".json"))
            if latest_path
            else 0
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def write(self, name: str, df: DataFrame) -> Table:
        """Stage ``df`` in a new directory, which is invisible to readers until committed."""
        path = f"{self.folder}/{name}/{uuid4().hex}"
        self._drafts.add(path)
        _created_paths[self.folder].add(path)
        df.write.parquet(path)
        return Table(df.schema.toNullable(), (path,))

    def write_all(self, frames: Mapping[str, DataFrame]) -> dict[str, Table]:
        """Stage several tables in parallel with :meth:`write`, discarding all if any fails."""
        try:
            return dict(
                zip(
                    frames,
                    run_in_parallel(self.spark, self.write, frames, frames.values()),
                )
            )
        except Exception:
            self.discard_drafts()
            raise

    def discard_drafts(self) -> None:
        """Delete the directories that this instance staged but never passed to a commit."""
        while self._drafts:
            self._remove(self._drafts.pop())

    def commit(
        self,
        base: Snapshot,
        tables: Mapping[str, Table],
        marks: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Commit ``tables`` atomically. Other tables and marks carry over from ``base``."""
        snapshot = Snapshot(
            self.spark,
            base.version + 1,
            {**base.tables, **tables},
            {**base.marks, **(marks or {})},
        )
        manifest = {
            "version": snapshot.version,
            "tables": {
                name: self._encode(table) for name, table in snapshot.tables.items()
            },
            "marks": snapshot.marks,
        }
        self._drafts.difference_update(*(table.paths for table in tables.values()))
        conflict_error = ConcurrentWriteError(
            f"{self.folder} has changed; run the job again"
        )
        if self.newest_version() != base.version:
            raise conflict_error
        path = self._manifest_path(snapshot.version)
        try:
            files.create_text(self.spark, path, json.dumps(manifest, indent=1))
        except FileExistsError as error:
            raise conflict_error from error
        _created_paths[self.folder].add(path)
        return snapshot

    def save(
        self,
        changes: Changes,
        base: Snapshot | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Write and commit ``changes``. Appended rows are matched to their table by column name."""
        base = base or self.snapshot()
        append_targets = {
            name: base.tables[name] for name in changes.append if name in base.tables
        }
        frames = {**changes.replace, **changes.append}
        frames |= {
            name: conform(frames[name], table.schema)
            for name, table in append_targets.items()
        }
        staged = self.write_all(frames)
        staged |= {
            name: table.plus(staged[name]) for name, table in append_targets.items()
        }
        return self.commit(base, staged, marks)

    def compact(self, name: str, sort_by: str) -> Snapshot:
        """Compact a table fragmented by small appends, sorting its rows by ``sort_by``.

        Sorted files cover narrow ranges, so later scans and rewrites touch fewer of them.
        """
        base = self.snapshot()
        snapshot = self.save(
            Changes(replace={name: base.read(name).orderBy(sort_by)}), base
        )
        self.reclaim()
        return snapshot

    def merge_appends(self, base: Snapshot, name: str) -> Snapshot:
        """Run size-tiered compaction on a table, or return ``base`` if no tier is full.

        This keeps both the directory count and write amplification logarithmic in the number of
        appends.
        """
        table = base.tables[name]
        tiers = defaultdict(list)
        data_dirs = [
            path for path in table.paths if _parent(path) == f"{self.folder}/{name}"
        ]
        if len(data_dirs) < FOLDERS_PER_MERGE:
            return base
        for path in data_dirs:
            tiers[
                int(math.log(files.size(self.spark, path) + 1, FOLDERS_PER_MERGE))
            ].append(path)
        candidates = Table(table.schema, tuple(max(tiers.values(), key=len)))
        if len(candidates.paths) < FOLDERS_PER_MERGE:
            return base
        compacted = self.write(name, candidates.read(self.spark))
        return self.commit(
            base, {name: table.without(candidates, self.spark).plus(compacted)}
        )

    def reclaim(self, *retained_snapshots: Snapshot) -> None:
        """Delete files this application wrote unless the latest or a retained snapshot uses them."""
        snapshots = (self.snapshot(), *retained_snapshots)
        tables = (table for snapshot in snapshots for table in snapshot.tables.values())
        referenced = {path for table in tables for path in table.paths}
        referenced |= {self._manifest_path(snapshot.version) for snapshot in snapshots}
        partly_referenced = set(map(_parent, referenced))
        for path in _created_paths[self.folder] - referenced:
            if path in partly_referenced:
                for file in (
                    set(files.glob(self.spark, f"{path}/part-*.parquet")) - referenced
                ):
                    files.remove(self.spark, file)
            else:
                self._remove(path)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data directories that the latest snapshot does not use.

        Directories from earlier applications are left to the owner's retention policy.
        """
        tables = self.snapshot().tables
        paths = {path for table in tables.values() for path in table.paths}
        referenced = paths | set(map(_parent, paths))
        return [
            folder
            for name in tables
            for folder in files.glob(
                self.spark, f"{self.folder}/{name}/{'[0-9a-f]' * 32}"
            )
            if folder not in referenced
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:012d}.json"

    def _remove(self, path: str) -> None:
        files.remove(self.spark, path)
        _created_paths[self.folder].discard(path)

    def _encode(self, table: Table) -> dict:
        # Store paths under the root as relative, so the whole table set can be moved or copied.
        paths = [path.removeprefix(f"{self.folder}/") for path in table.paths]
        return {"paths": paths, "schema": table.schema.jsonValue()}

    def _decode(self, entry: dict) -> Table:
        paths = (
            p if urlsplit(p).scheme else f"{self.folder}/{p}" for p in entry["paths"]
        )
        return Table(StructType.fromJson(entry["schema"]), tuple(paths))


def _parent(path: str) -> str:
    return path.rpartition("/")[0]
