"""Parquet tables with atomic, idempotent writes.

Spark writes each change to a new folder, which is then committed by a small JSON manifest listing
the table's folders. Write cost scales with the changed rows rather than the table size, and a
failed write leaves the previous version readable. A table supports one writer at a time.

    <table>/versions/000000000007.json
    <table>/rows-<id>/part-*.parquet
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.filesystem import FileSystem, ManagedPath

Schema = StructType | str

_VERSION = "_version"
_DELETED = "_deleted"
# Prefixes of one-off writers. Their IDs track rows in the table, so a full replace clears them.
_REPAIR, _LOAD = "repair-", "load-"


class WriteVersion(NamedTuple):
    """Idempotency key for a write. Numbers must increase monotonically for each writer."""

    writer: str
    number: int

    @classmethod
    def of_repair(cls, name: str) -> WriteVersion:
        return cls(f"{_REPAIR}{name}", 0)

    @classmethod
    def of_load(cls, name: str) -> WriteVersion:
        return cls(f"{_LOAD}{name}", 0)


class Table:
    """A table that supports appends, full overwrites and partition overwrites."""

    max_folders = 16
    settled_bytes = 1 << 30
    retention_seconds = 3600

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        self.partition_by = partition_by
        self._files = FileSystem(spark, self.path)
        self._own_folders: dict[str, ManagedPath] = {}
        self._unused_since: dict[str, float] = {}
        self._own_manifests: list[ManagedPath] = []

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable for `retention_seconds` once replaced."""
        return self._scan(self._manifest()["folders"]).select(*self.schema.names)

    def last_written(self, with_deletions: bool = False) -> DataFrame:
        """Read back the rows of the latest write, which is cheaper than recomputing them."""
        manifest = self._manifest()
        is_latest = (F.col(_VERSION) == manifest["version"]) & (
            ~F.col(_DELETED) | with_deletions
        )
        return (
            self._scan(manifest["folders"][-1:])
            .filter(is_latest)
            .select(*self.schema.names)
        )

    def is_new(self) -> bool:
        """Return True if no write has been committed yet."""
        return self._manifest()["version"] == 0

    def append(self, rows: DataFrame, write_id: WriteVersion | None = None) -> bool:
        """Append rows. As with every write, return False if `write_id` was already applied."""
        return self._write(self._stored(rows), write_id, "append")

    def replace(self, rows: DataFrame, write_id: WriteVersion | None = None) -> bool:
        """Overwrite the table with `rows`. Earlier repairs and loads can then be reapplied."""
        return self._write(self._stored(rows), write_id, "replace")

    def replace_partitions(self, rows: DataFrame) -> bool:
        """Overwrite only the partitions present in `rows`."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        return self._write(self._stored(rows), None, "replace_partitions")

    def rewrite(self) -> None:
        """Compact the table into a single write, so readers have no versions to merge."""
        self._write(self._stored(self.read()), None, "rewrite")

    def unused_folders(self) -> list[str]:
        """List folders of replaced or failed writes, for a retention job to delete between runs."""
        used = {folder["name"] for folder in self._manifest()["folders"]}
        unused = set(self._files.names_in(self.path)) - used
        return [
            f"{self.path}/{name}" for name in sorted(unused) if name.startswith("rows-")
        ]

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge stored rows without changing the logical contents. A no-op in the base class."""
        return df

    def _stored(self, rows: DataFrame, deleted: Column | None = None) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        return rows.select(
            *columns, (F.lit(False) if deleted is None else deleted).alias(_DELETED)
        )

    def _manifest(self) -> dict:
        manifest = _read_latest_manifest(self._files, self.path)
        if manifest and manifest["definition"] != self._definition():
            raise ValueError(f"{self.path} holds a table with other columns or keys")
        return manifest or {"version": 0, "folders": [], "writers": {}}

    def _definition(self) -> dict:
        return {"schema": self.schema.simpleString(), "partition_by": self.partition_by}

    def _scan(self, folders: list[dict]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(_DELETED, "boolean").add(_VERSION, "long")
        )
        roots = [f"{self.path}/{folder['name']}" for folder in folders]
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).filter(F.lit(False))
        if not self.partition_by:
            return self.spark.read.schema(schema).parquet(*roots)
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*[f"{root}/{partition}" for partition in folder["partitions"]])
            for root, folder in zip(roots, folders)
        ]
        return reduce(DataFrame.unionByName, scans)

    def _write(self, df: DataFrame, write_id: WriteVersion | None, mode: str) -> bool:
        previous = self._manifest()
        writers = dict(previous["writers"])
        if mode == "replace":
            writers = {
                key: n
                for key, n in writers.items()
                if not key.startswith((_REPAIR, _LOAD))
            }
        if write_id:
            if write_id.number <= writers.get(write_id.writer, -1):
                return False
            writers[write_id.writer] = write_id.number

        version = previous["version"] + 1
        retained = (
            [] if mode in ("replace", "rewrite") else self._compact(previous["folders"])
        )
        new_folder = self._new_folder(
            df.withColumn(_VERSION, F.lit(version).cast("long"))
        )
        if mode == "replace_partitions":
            replaced = set(new_folder["partitions"])
            retained = [
                f | {"partitions": sorted({*f["partitions"]} - replaced)}
                for f in retained
            ]
        folders = [
            folder for folder in [*retained, new_folder] if folder["partitions"] != []
        ]
        manifest = dict(
            definition=self._definition(),
            version=version,
            folders=folders,
            writers=writers,
        )
        manifest_path = f"{self.path}/versions/{version:012}.json"
        self._own_manifests.append(
            self._files.create_text(manifest_path, json.dumps(manifest))
        )
        self._tidy_up(keep=previous["folders"] + folders)
        return True

    def _new_folder(self, df: DataFrame) -> dict:
        folder = self._files.new_folder(self.path, "rows")
        name = folder.path.rpartition("/")[2]
        self._own_folders[name] = folder
        partitions = None
        if self.partition_by:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            writer = df.hint("rebalance", self.partition_by).write
            writer.partitionBy(self.partition_by).mode("append").parquet(folder.path)
            partitions = self._files.names_in(folder.path)
        else:
            df.write.mode("append").parquet(folder.path)
        return {
            "name": name,
            "bytes": self._files.bytes_in(folder.path),
            "partitions": partitions,
        }

    def _compact(self, folders: list[dict]) -> list[dict]:
        """Compact the newest folders once at least `max_folders` are eligible.

        Compaction is size-tiered: an older folder is included only when the newer ones total at
        least half its size, so a row is rewritten O(log n) times over the life of a stream.
        """
        candidates = [folder for folder in folders if not self._is_settled(folder)]
        if len(candidates) < self.max_folders:
            return folders
        to_compact = [candidates.pop(), candidates.pop()]
        while candidates and candidates[-1]["bytes"] <= 2 * sum(
            f["bytes"] for f in to_compact
        ):
            to_compact.append(candidates.pop())
        merged_df = self._merge(self._scan(to_compact))
        if not candidates:
            # Drop tombstones, since no older rows remain for them to mask.
            merged_df = merged_df.filter(~F.col(_DELETED))
        return [
            *(f for f in folders if f not in to_compact),
            self._new_folder(merged_df),
        ]

    def _is_settled(self, folder: dict) -> bool:
        """Return True if the folder is large and compacting it again would only copy its data."""
        return not self.partition_by and folder["bytes"] >= self.settled_bytes

    def _tidy_up(self, keep: list[dict]) -> None:
        """Delete this instance's old manifests, and its unreferenced folders past retention."""
        while len(self._own_manifests) > 2:
            self._own_manifests.pop(0).remove()
        now = time.monotonic()
        for name in self._own_folders.keys() - {folder["name"] for folder in keep}:
            if now - self._unused_since.setdefault(name, now) >= self.retention_seconds:
                del self._unused_since[name]
                self._own_folders.pop(name).remove()


class KeyedTable(Table):
    """A table that keeps the latest row per key, ordered by `newest_by` and then write version.

    If `combine` maps each remaining column to a SQL aggregate such as `sum`, rows that tie on
    `newest_by` are aggregated instead. This lets the table hold a stream's running state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        combine: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.newest_by = list(newest_by)
        self.combine = dict(combine or {})

    def upsert(
        self,
        rows: DataFrame,
        write_id: WriteVersion | None = None,
        delete: Column | None = None,
    ) -> bool:
        """Upsert rows by key. Rows for which `delete` is true are written as tombstones.

        Rows within a write must be unique on the keys plus `newest_by`.
        """
        if self.combine and delete is not None:
            raise ValueError(
                "keys cannot be deleted from a table that combines its rows"
            )
        deleted = None if delete is None else delete.eqNullSafe(True)
        return self._write(self._stored(rows, deleted), write_id, "append")

    def read(
        self, matching: DataFrame | None = None, since: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to `matching` on some or all keys.

        `since` is an inclusive lower bound on the first `newest_by` column. Files that contain
        only older rows are skipped.
        """
        folders = self._manifest()["folders"]
        df = self._scan(folders)
        if since is not None:
            df = df.filter(F.col(self.newest_by[0]) >= since)
        if matching is not None:
            if not set(matching.columns) <= set(self.keys):
                raise ValueError(
                    f"{matching.columns} are not among the keys {self.keys}"
                )
            df = df.join(matching, matching.columns, "left_semi")
        if len(folders) > 1 or self.newest_by:
            df = self._merge(df)
        return df.filter(~F.col(_DELETED)).select(*self.schema.names)

    def read_with_actions(self) -> DataFrame:
        """Return current rows with the last write's `action`: `inserted`, `updated` or `kept`."""
        manifest = self._manifest()
        key_window = self._newest_first()
        action = (
            F.when(F.col(_VERSION) < manifest["version"], "kept")
            .when(~F.lead(_DELETED).over(key_window), "updated")
            .otherwise("inserted")
        )
        df = self._scan(manifest["folders"]).withColumn("action", action)
        return (
            self._merge(df)
            .filter(~F.col(_DELETED))
            .select(*self.schema.names, "action")
        )

    def _definition(self) -> dict:
        schema = self.schema.simpleString()
        return dict(
            schema=schema,
            keys=self.keys,
            newest_by=self.newest_by,
            combine=self.combine,
        )

    def _is_settled(self, folder: dict) -> bool:
        return False

    def _newest_first(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, [*self.newest_by, _VERSION])
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        # Each key has few rows, so partial aggregation before the shuffle would only add overhead.
        if self.combine:
            agg_specs = self.combine.items()
            agg_exprs = [
                F.call_function(func, F.col(name)).alias(name)
                for name, func in agg_specs
            ]
            grouped = df.repartition(*self.keys).groupBy(
                *self.keys, *self.newest_by, _DELETED
            )
            df = grouped.agg(*agg_exprs, F.max(_VERSION).alias(_VERSION))
            if not self.newest_by:
                return df
        is_latest = F.lag(_VERSION).over(self._newest_first()).isNull()
        return df.withColumn("_newest", is_latest).filter("_newest").drop("_newest")


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at `path` using the definition stored in its manifest."""
    manifest = _read_latest_manifest(FileSystem(spark, path), path.rstrip("/"))
    if manifest is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    definition = manifest["definition"]
    return (KeyedTable if "keys" in definition else Table)(spark, path, **definition)


def _read_latest_manifest(fs: FileSystem, path: str) -> dict | None:
    versions = fs.names_in(f"{path}/versions")
    return (
        json.loads(fs.read_text(f"{path}/versions/{versions[-1]}"))
        if versions
        else None
    )
