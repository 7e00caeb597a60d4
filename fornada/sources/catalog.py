"""Catalog of a job's input tables and their locations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from fornada.functions.parsing import parse_date_with_format, iso_day
from fornada.session import once
from fornada.sources.files import ParquetFiles
from fornada.sources.schemas import SCHEMAS
from fornada.storage.scratch import RollingScratchTable

# Tables that store dates as strings, mapped to their date column.
_STRING_DATE_COLUMNS = {"order_documents": "date", "till_rows": "sale_date"}


class Location(Protocol):
    """A data source for a table. See `sources.files` and `sources.database`."""

    # Whether `fingerprint` changes whenever the data changes.
    shows_changes: bool

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the data using the declared schema of `table`."""

    def fingerprint(self, spark: SparkSession) -> Any:
        """Return a cheap fingerprint that lets a restarted job detect changed input."""


@dataclass(frozen=True)
class Sources:
    """Input tables by name, e.g. `sources["shop_orders"]`. Tables are opened lazily.

    A DataFrame, such as a stream or a connector's output, can be used in place of a location.
    """

    spark: SparkSession
    locations: Mapping[str, Location | DataFrame]
    date_formats: tuple[str, ...] = ()

    @classmethod
    def empty(cls, spark: SparkSession) -> Sources:
        """Create sources with every table empty, as a base for a batch that supplies only some."""
        return cls(
            spark, {name: spark.read.schema(s).parquet() for name, s in SCHEMAS.items()}
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Create sources that read each table from `<data_dir>/<name>.parquet`."""
        if not data_dir:
            raise ValueError("the sources need a location")
        return cls(
            spark,
            {name: ParquetFiles(f"{data_dir}/{name}.parquet") for name in SCHEMAS},
        )

    def using(self, **locations: Location | DataFrame) -> Sources:
        """Return a copy with the given table locations overridden."""
        if unknown := sorted(set(locations) - set(SCHEMAS)):
            raise ValueError(f"unknown source tables: {unknown}")
        return replace(self, locations={**self.locations, **locations})

    def reading_dates(self, formats: Sequence[str]) -> Sources:
        """Return a copy that parses dates in `formats` in addition to yyyy-MM-dd.

        See `functions.parsing.parse_date_with_format` for the format syntax.
        """
        return replace(self, date_formats=tuple(formats))

    def require(self, *tables: str) -> None:
        if missing := [table for table in tables if self.locations.get(table) is None]:
            raise ValueError(f"no location is set for {', '.join(missing)}")

    def read(self, table: str) -> DataFrame:
        df = self.as_delivered(table)
        if not self.date_formats or table not in _STRING_DATE_COLUMNS:
            return df
        raw_date = col(_STRING_DATE_COLUMNS[table])
        parsed_date = coalesce(
            iso_day(raw_date),
            *(parse_date_with_format(raw_date, f) for f in self.date_formats),
        )
        return df.withColumn(
            _STRING_DATE_COLUMNS[table], coalesce(parsed_date.cast("string"), raw_date)
        )

    __getitem__ = read

    def as_delivered(self, table: str) -> DataFrame:
        """Read a table without normalizing its dates."""
        self.require(table)
        location = self.locations[table]
        return (
            location
            if isinstance(location, DataFrame)
            else location.read(self.spark, table)
        )

    def landed(self) -> Sources:
        """Return a copy that stages text files and database tables in scratch storage on first use.

        A load reads each source several times. Staging ensures that text is parsed once and that
        all steps see the same snapshot of a database table.
        """

        def stage_table(table: str, scratch_table: RollingScratchTable) -> DataFrame:
            return scratch_table.stage(self.as_delivered(table))

        landed_sources = {
            table: _LandedSource(
                location,
                once(partial(stage_table, table, RollingScratchTable(self.spark))),
            )
            for table, location in self.locations.items()
            if not isinstance(location, DataFrame | ParquetFiles | _LandedSource)
        }
        return self.using(**landed_sources)

    def show_changes(self) -> bool:
        """Return whether `fingerprint` detects data changes. False for databases and DataFrames."""
        locations = self.locations.values()
        return all(
            not isinstance(location, DataFrame) and location.shows_changes
            for location in locations
        )

    def fingerprint(self) -> dict[str, Any]:
        return {
            table: (
                location.semanticHash()
                if isinstance(location, DataFrame)
                else location.fingerprint(self.spark)
            )
            for table, location in self.locations.items()
        }


@dataclass(frozen=True)
class _LandedSource:
    origin: Location
    copy: Callable[[], DataFrame]

    @property
    def shows_changes(self) -> bool:
        return self.origin.shows_changes

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.copy()

    def fingerprint(self, spark: SparkSession) -> Any:
        return self.origin.fingerprint(spark)
