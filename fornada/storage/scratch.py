"""Scratch tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

They cut lineage, survive the loss of executors, and are removed when the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fornada.sources.formats import COMPACT_PARQUET
from fornada.storage.files import ManagedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch folder."""
    return f"{_current_folder(spark)}/{label}-{uuid4().hex}"


def stage(
    rows: DataFrame, label: str = "rows", compression: str | None = None
) -> DataFrame:
    """Materialize `rows` to a scratch table and return a DataFrame that reads from it.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer
    accurate size statistics.
    """
    return _materialize(
        rows, new_scratch_path(rows.sparkSession, label), compression=compression
    )


def stage_compressed(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Like `stage`, but use about half the storage. Intended for large tables of ids and numbers."""
    return _materialize(
        rows, new_scratch_path(rows.sparkSession, label), **COMPACT_PARQUET
    )


class RollingScratchTable:
    """A scratch table that retains only its latest version.

    All versions belong to the scope in which this object was created, so they outlive scopes
    opened later.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _current_folder(spark)
        self._latest: ManagedFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage `rows`, then delete the previous version, which must not be read afterwards."""
        previous, self._latest = self._latest, ManagedFolder(
            self._spark, self._parent, "relay"
        )
        staged_df = _materialize(rows, f"{self._latest}/rows")
        if previous:
            previous.remove()
        return staged_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    folder = ManagedFolder(spark, _application_folder(spark), "scope")
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _materialize(
    rows: DataFrame, path: str, compression: str | None = None, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _current_folder(spark: SparkSession) -> str:
    return _scope.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(spark, get_checkpoint_folder(spark), "fornada")
        folder.remove_at_exit()
        _application_folders[app_id] = str(folder)
    return _application_folders[app_id]
