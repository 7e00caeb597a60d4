"""Atomic publishing of multiple tables.

Spark writes each table to a new folder that is not yet visible to readers. A release is a small
JSON manifest that lists the folders of every table, and creating the manifest commits the release:

    <root>/_releases/00000007.json
    <root>/sales/load=<random>/store_id=1/...

Files are never modified or deleted, so readers keep a consistent snapshot while a load runs, and
a failed load is never visible. A single writer is assumed; a concurrent writer fails if its
release number already exists.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count
from pyspark.sql.types import StructType

from fornada.operators.frames import union_with_label
from fornada.session import run_concurrently
from fornada.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from fornada.storage.files import SharedPath
from fornada.storage.scratch import new_scratch_path

_ABANDONED = "_abandoned.json"


@dataclass(frozen=True)
class Table:
    """Table metadata: schema, partitioning, format and data folders relative to `<root>/<name>`."""

    name: str
    schema: str
    folders: Sequence[str]
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    @classmethod
    def empty(
        cls, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        return cls(name, schema.json(), [], partition_by)

    @property
    def columns(self) -> str:
        """The column names and types, ignoring nullability."""
        return StructType.fromJson(json.loads(self.schema)).simpleString()


class Warehouse:
    """A root folder containing tables and their release manifests."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("a warehouse needs a location")
        self.spark = spark
        self.root = SharedPath(spark, root)

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at `root`, or a temporary one for a dry run if `root` is None."""
        return cls(spark, new_scratch_path(spark, "output") if root is None else root)

    def current(self) -> Release:
        """Return the latest release, or an empty release 0 if nothing has been published."""
        manifest_paths = self.root.glob("_releases/*.json")
        if not manifest_paths:
            return Release(self, 0)
        manifest = (self.root / manifest_paths[-1]).read_json()
        tables = {table["name"]: Table(**table) for table in manifest["tables"]}
        return Release(self, manifest["number"], tables, manifest["notes"])

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        """Write `df` to a new folder, visible to readers once a release lists the returned table."""
        table = Table(
            name, df.schema.json(), [f"load={uuid4()}"], partition_by, file_format
        )
        writer = df.write.format(file_format).options(**WRITE_OPTIONS[file_format])
        (path,) = self.paths(table)
        writer.partitionBy(*partition_by).save(path)
        if partition_by and not SharedPath(self.spark, path).glob("*=*"):
            return Table.empty(name, df.schema, partition_by)
        return table

    def read(self, table: Table) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.schema))
        reader = self.spark.read.format(table.file_format).schema(schema)
        reader = reader.options(**READ_OPTIONS[table.file_format])
        if not (table.partition_by and table.folders):
            return reader.load(self.paths(table))
        df = reader.option("basePath", f"{self.root}/{table.name}").load(
            self.paths(table)
        )
        return df.select(*schema.names)

    def paths(self, table: Table) -> list[str]:
        """Return the full paths of a table's folders, for tools that read the files directly."""
        return [f"{self.root}/{table.name}/{folder}" for folder in table.folders]

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Publish `df` as the new contents of a table and read it back."""
        table = self.write(name, df, file_format=file_format)
        return self.current().followed_by([table]).publish().read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> Release:
        """Write multiple tables concurrently and publish them atomically."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        return (
            self.current()
            .followed_by(run_concurrently(self.spark, *write_tasks))
            .publish()
        )


@dataclass(frozen=True)
class Release:
    """An immutable snapshot of a warehouse."""

    warehouse: Warehouse
    number: int
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise LookupError(
                f"no table {name!r} is published in {self.warehouse.root}"
            )
        return self.warehouse.read(self.tables[name])

    def paths(self, name: str) -> list[str]:
        return self.warehouse.paths(self.tables[name])

    def row_counts(self, names: Iterable[str], column: str = "row_count") -> DataFrame:
        """Return each table's row count from its stored files, including empty tables."""
        counts = {name: self.read(name).agg(count("*").alias(column)) for name in names}
        return union_with_label(counts, "table_name")

    def extended(self, increment: Table) -> Table:
        """Return `increment` appended to the existing table of the same name, if any."""
        existing_folders = (
            self.tables[increment.name].folders if increment.name in self.tables else []
        )
        return replace(increment, folders=[*existing_folders, *increment.folders])

    def patched(self, patch: Table, partitions: Iterable[Sequence[int]]) -> Table:
        """Return the existing table with the given partitions replaced by `patch`."""
        if patch.name not in self.tables:
            return patch
        replaced_suffixes = tuple(
            _partition_path(patch.partition_by, values) for values in partitions
        )
        retained_folders = []
        for folder in self.tables[patch.name].folders:
            leaf_folders = (
                [folder] if "/" in folder else self._partition_folders(patch, folder)
            )
            unchanged = [
                leaf for leaf in leaf_folders if not leaf.endswith(replaced_suffixes)
            ]
            retained_folders += (
                [folder] if unchanged and unchanged == leaf_folders else unchanged
            )
        return replace(patch, folders=[*retained_folders, *patch.folders])

    def followed_by(self, updated_tables: Iterable[Table], **notes: Any) -> Release:
        """Return the next release with `updated_tables` applied. It is readable but unpublished."""
        tables = {**self.tables, **{table.name: table for table in updated_tables}}
        return Release(self.warehouse, self.number + 1, tables, {**self.notes, **notes})

    def without(self, name: str) -> Release:
        """Return a view of this release that excludes the named table."""
        return replace(
            self, tables={key: t for key, t in self.tables.items() if key != name}
        )

    def with_folders(self, name: str, folders: Sequence[str]) -> Release:
        """Return a view of this release in which the named table reads only from `folders`."""
        table = replace(self.tables[name], folders=folders)
        return replace(self, tables={**self.tables, name: table})

    def contains(self, earlier: Release, name: str) -> bool:
        """Check that a table retains all its folders from `earlier` and has the same schema."""
        same_schema = self.tables[name].columns == earlier.tables[name].columns
        return same_schema and set(self.paths(name)) >= set(earlier.paths(name))

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier releases and failed jobs, for retention cleanup."""
        referenced = {
            f"{t.name}/{f.split('/')[0]}"
            for t in self.tables.values()
            for f in t.folders
        }
        root = self.warehouse.root
        return [
            f"{root}/{folder}"
            for folder in root.glob("*/load=*")
            if folder not in referenced
        ]

    def publish(self) -> Release:
        """Write this release's manifest, making it the current release."""
        tables = [asdict(table) for table in self.tables.values()]
        manifest = {"number": self.number, "notes": self.notes, "tables": tables}
        (self.warehouse.root / f"_releases/{self.number:08d}.json").create_json(
            manifest
        )
        return self

    def _partition_folders(self, table: Table, folder: str) -> list[str]:
        pattern = folder + _partition_path(
            table.partition_by, "*" * len(table.partition_by)
        )
        return (self.warehouse.root / table.name).glob(pattern)


class Draft:
    """Tracks the tables that a job has written but not yet published.

    Each completed step is recorded on disk, so a restart with the same settings reuses its output.
    If a new release has been published or the settings change, the job reruns every step.
    """

    def __init__(self, warehouse: Warehouse, settings: Mapping[str, Any]):
        self.base = warehouse.current()
        self.tables: dict[str, Table] = {}
        settings_hash = hashlib.sha256(
            json.dumps(settings, sort_keys=True, default=str).encode()
        )
        folder = (
            warehouse.root
            / f"_drafts/{self.base.number:08d}-{settings_hash.hexdigest()}"
        )
        self._records = folder / str(len(folder.glob(f"*/{_ABANDONED}")))
        self._locks: dict[str, Lock] = {}

    def step(self, label: str, write_table: Callable[[], Table]) -> Table:
        """Return the step's table, calling `write_table` only if the step has not completed."""
        with self._locks.setdefault(label, Lock()):
            if label not in self.tables:
                metadata_path = self._records / f"{label}.json"
                if not metadata_path.exists():
                    metadata_path.create_json(asdict(write_table()))
                self.tables[label] = Table(**metadata_path.read_json())
            return self.tables[label]

    def abandon(self, reason: str) -> None:
        """Mark the draft as abandoned so the next run with these settings does not resume it."""
        (self._records / _ABANDONED).create_json({"reason": reason})


def collect_partition_values(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[int, ...]]:
    """Collect the distinct partition values of `df`. The result is bounded by the folder count."""
    return [tuple(row) for row in df.select(*columns).distinct().collect()]


def partition_filter(
    columns: Sequence[str], partitions: Iterable[Sequence[int]]
) -> Column:
    """Build a predicate on integer partition columns only, to allow partition pruning."""
    partition_key = concat_ws("/", *(col(name).cast("string") for name in columns))
    return partition_key.isin(["/".join(map(str, values)) for values in partitions])


def _partition_path(columns: Sequence[str], values: Sequence[Any]) -> str:
    return "".join(
        f"/{column}={value}" for column, value in zip(columns, values, strict=True)
    )
