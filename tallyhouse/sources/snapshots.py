"""Atomic multi-table publishing, so that readers never see a partial update.

Spark writes each attempt's tables to a separate folder. Publishing then adds one small
manifest that lists them, and readers use the latest manifest::

    <root>/versions/00000002.json
    <root>/data/00000002-<attempt>/<table>/

Nothing is overwritten or deleted. A failed or interrupted attempt has no manifest and is
never read, and readers of older versions are unaffected by new writes.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import literal_table, union_all
from tallyhouse.sources.files import Folder

_UNPARTITIONED = ""
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    # Use a null marker that matches no value, so an empty field is null but "" is an empty string.
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": "\0",
        "lineSep": "\n",
    },
}


class SnapshotError(LookupError):
    """No snapshot has been published, or a requested table is missing from the snapshot."""


class PublishConflictError(RuntimeError):
    """Another writer published this version first. Retry from the latest snapshot."""


@dataclass
class Snapshot:
    """One version of a set of tables and documents. Version 0 is the empty store."""

    store: SnapshotStore
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    documents: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def require(self, *names: str) -> None:
        missing = [name for name in names if name not in self]
        if missing:
            location = f"version {self.version} of {self.store.folder.root}"
            raise SnapshotError(f"{location} lacks {', '.join(missing)}")

    def partitions(self, name: str) -> list[str]:
        return sorted(self.tables[name]["parts"]) if name in self else []

    def paths(self, name: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return a table's data folders, optionally limited to the given partitions."""
        self.require(name)
        partition_paths = self.tables[name]["parts"]
        partition_values = sorted(partition_paths if partitions is None else partitions)
        return [
            self.store.folder.path(path)
            for value in partition_values
            for path in partition_paths.get(value, [])
        ]

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        paths = self.paths(name, partitions)
        table, spark = self.tables[name], self.store.spark
        schema = StructType.fromJson(table["schema"])
        if not paths:
            return literal_table(spark, [], schema.toNullable().toDDL())
        return spark.read.load(
            paths, table["format"], schema, **_READ_OPTIONS[table["format"]]
        )

    def document_path(self, name: str) -> str:
        return self.store.folder.path(self.documents[name])

    def read_document(self, name: str) -> str:
        return self.store.folder.read_text(self.documents[name])


@dataclass
class Attempt(Snapshot):
    """The next, unpublished version. Threads may write different tables concurrently."""

    attempt_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the table read back from storage."""
        path = self._place(name)
        df.write.save(
            self.store.folder.path(path), file_format, **_WRITE_OPTIONS[file_format]
        )
        self._describe(name, df, {_UNPARTITIONED: [path]}, file_format)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> list[str]:
        """Append rows to a table and return the partition values that were written."""
        partition_paths = self._parts(name)
        new_paths = self._write_parts(name, df, partition_expr)
        for value, paths in new_paths.items():
            partition_paths[value] = partition_paths.get(value, []) + paths
        self._describe(name, df, partition_paths)
        return sorted(new_paths)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        partition_values: list[str],
    ) -> None:
        """Replace the given partitions with ``df``. Other partitions keep their files."""
        retained_paths = {
            value: paths
            for value, paths in self._parts(name).items()
            if value not in partition_values
        }
        self._describe(
            name, df, retained_paths | self._write_parts(name, df, partition_expr)
        )

    def merge(
        self,
        name: str,
        changes: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes``, rewriting only the affected partitions.

        ``merge_fn`` receives the existing rows of those partitions and the changes, both with the
        same schema, and returns the partitions' new contents.
        """
        partition_values = [
            value for (value,) in changes.select(partition_expr).distinct().collect()
        ]
        existing_df = (
            self.read(name, partition_values) if name in self else changes.limit(0)
        )
        self.replace(
            name, merge_fn(existing_df, changes), partition_expr, partition_values
        )

    def compact(self, name: str) -> None:
        """Compact each partition fragmented by appends into a single folder."""
        partition_paths = self._parts(name)
        fragmented = [
            value for value, paths in partition_paths.items() if len(paths) > 1
        ]
        if fragmented == [_UNPARTITIONED]:
            self.write(name, self.read(name).hint("rebalance"))
        elif fragmented:
            df = union_all(
                self.read(name, [value]).withColumn("part", F.lit(value))
                for value in fragmented
            )
            compacted_paths = self._write_parts(
                name, df.hint("rebalance", "part"), F.col("part")
            )
            self.tables[name]["parts"] = partition_paths | compacted_paths

    def write_document(self, name: str, chunks: Iterable[str]) -> None:
        self.store.folder.create_text(self._place(name), chunks)
        self.documents[name] = self._place(name)

    def publish(self, **notes: Any) -> Snapshot:
        """Make this version visible to readers. ``notes`` are committed with the tables."""
        manifest = {
            "tables": self.tables,
            "documents": self.documents,
            "notes": self.notes | notes,
        }
        try:
            self.store.folder.create_text(
                _manifest_name(self.version), [json.dumps(manifest)]
            )
        except FileExistsError as error:
            raise PublishConflictError(
                f"version {self.version} is already published"
            ) from error
        return Snapshot(self.store, self.version, **manifest)

    def _place(self, name: str) -> str:
        return f"data/{self.version:08d}-{self.attempt_id}/{name}"

    def _parts(self, name: str) -> dict[str, list[str]]:
        return dict(self.tables[name]["parts"]) if name in self else {}

    def _describe(
        self,
        name: str,
        df: DataFrame,
        partition_paths: dict[str, list[str]],
        file_format: str = "parquet",
    ) -> None:
        schema = df.schema.jsonValue()
        self.tables[name] = {
            "format": file_format,
            "schema": schema,
            "parts": partition_paths,
        }

    def _write_parts(
        self, name: str, df: DataFrame, partition_expr: Column | None
    ) -> dict[str, list[str]]:
        path = self._place(name)
        target = self.store.folder.path(path)
        if partition_expr is None:
            df.write.parquet(target, **_WRITE_OPTIONS["parquet"])
            return {_UNPARTITIONED: [path]}
        output_df = df.withColumn("part", partition_expr)
        output_df.write.partitionBy("part").parquet(target, **_WRITE_OPTIONS["parquet"])
        partition_dirs = [
            entry
            for entry in self.store.folder.names(path)
            if entry.startswith("part=")
        ]
        return {
            entry.removeprefix("part="): [f"{path}/{entry}"] for entry in partition_dirs
        }


class SnapshotStore:
    """Manages the published snapshots under one folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def current(self) -> Snapshot:
        manifests = [
            name for name in self.folder.names("versions") if name[0].isdigit()
        ]
        return self.at(int(manifests[-1].removesuffix(".json")) if manifests else 0)

    def at(self, version: int) -> Snapshot:
        manifest = (
            json.loads(self.folder.read_text(_manifest_name(version)))
            if version
            else {}
        )
        return Snapshot(self, version, **manifest)

    def obsolete(self, keep: int = 2) -> list[str]:
        """List paths unreferenced by the latest ``keep`` versions, for a retention job to delete.

        Age alone is not enough, because a version shares unchanged files with earlier ones.
        Attempts at the next version may still be running and are excluded.
        """
        latest_version = self.current().version
        referenced_paths = set()
        for version in range(
            max(1, latest_version - max(1, keep) + 1), latest_version + 1
        ):
            snapshot = self.at(version)
            referenced_paths.update(map(snapshot.document_path, snapshot.documents))
            for name in snapshot.tables:
                referenced_paths.update(
                    re.sub("/part=[^/]*$", "", path) for path in snapshot.paths(name)
                )
        candidate_paths = (
            self.folder.path(f"data/{attempt}/{name}")
            for attempt in self.folder.names("data")
            if int(attempt.partition("-")[0]) <= latest_version
            for name in self.folder.names(f"data/{attempt}")
        )
        return [path for path in candidate_paths if path not in referenced_paths]

    def compact(self) -> Snapshot:
        """Compact all tables to one folder per partition and publish, keeping manifests small."""
        pending = self.update()
        for name in list(pending.tables):
            pending.compact(name)
        return pending.publish()

    def rebuild(self) -> Attempt:
        """Start an empty version for a full rebuild."""
        return Attempt(self, self.current().version + 1)

    def update(self) -> Attempt:
        """Start a version that inherits the current snapshot's tables, documents and notes."""
        base = self.current()
        inherited_metadata = copy.deepcopy((base.tables, base.documents, base.notes))
        return Attempt(self, base.version + 1, *inherited_metadata)


def _manifest_name(version: int) -> str:
    return f"versions/{version:08d}.json"
