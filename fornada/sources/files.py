"""File-based sources for Parquet, JSON and CSV tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    raise_error,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from fornada.operators.numbering import number_rows
from fornada.sources.formats import READ_OPTIONS
from fornada.sources.schemas import SCHEMAS
from fornada.storage.files import SharedPath
from fornada.storage.scratch import stage

# Maps column names to the camelCase field names used in the master data JSON files.
JSON_FIELD_MAPPING = {
    "first_name": "firstName",
    "last_name": "lastName",
    "postal_code": "postalCode",
}


@dataclass(frozen=True)
class _FileSource:
    path: str

    shows_changes = True

    def fingerprint(self, spark: SparkSession) -> list:
        path = SharedPath(spark, self.path)
        return [
            repr(self),
            *([path.size(), path.modified_at()] if path.exists() else []),
        ]


@dataclass(frozen=True)
class ParquetFiles(_FileSource):
    """A Parquet file or a directory of Parquet files."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table]).parquet(self.path)


@dataclass(frozen=True)
class JsonLines(_FileSource):
    """JSON Lines files, as exported by document databases. A corrupt record fails the read.

    Set `unnumbered` if the export lacks the table's first column. Rows are then numbered in file
    order and a `file_name` column is added.
    """

    unnumbered: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        df = (
            spark.read.schema(SCHEMAS[table])
            .options(**READ_OPTIONS["json"])
            .json(self.path)
        )
        key_col = df.columns[0]
        if self.unnumbered:
            return _number_in_file_order(df.drop(key_col), key_col)
        return df.withColumn(
            key_col, coalesce(key_col, raise_error(f"{self.path} lacks a {key_col}"))
        )

    def corrupt_records(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the `file_name` and raw `record` of each corrupt line that would fail `read`."""
        schema = StructType([*SCHEMAS[table], StructField("record", StringType())])
        df = spark.read.json(self.path, schema, columnNameOfCorruptRecord="record")
        corrupt = df.filter(col("record").isNotNull()).select(
            "*", "_metadata.file_name"
        )
        # Spark only validates the fields that a query reads, so materialize all of them first.
        return stage(corrupt, "corrupt").select("file_name", "record")


@dataclass(frozen=True)
class JsonArrays(_FileSource):
    """Files that each contain one JSON array of objects, the exchange format for master data."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = SCHEMAS[table]
        json_fields = [
            StructField(JSON_FIELD_MAPPING.get(f.name, f.name), f.dataType)
            for f in schema
        ]
        reader = spark.read.schema(StructType(json_fields)).options(
            **READ_OPTIONS["json"]
        )
        return reader.json(self.path, multiLine=True, encoding="UTF-8").toDF(
            *schema.names
        )


@dataclass(frozen=True)
class HeaderCsv(_FileSource):
    """CSV files with a common header. Columns resolve by name; a malformed record fails the read.

    If the files lack the table's first column, rows are numbered in file order and a `file_name`
    column is added. `multi_line` allows line breaks in quoted fields, but makes the files
    non-splittable.
    """

    multi_line: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = SCHEMAS[table]
        key_col, *required_cols = schema.names
        reader = spark.read.options(**READ_OPTIONS["csv"])
        df = reader.csv(self.path, multiLine=self.multi_line, enforceSchema=False)
        if missing := [name for name in required_cols if name not in df.columns]:
            raise ValueError(f"{self.path} lacks the columns {missing}")
        typed_cols = [col(field.name).cast(field.dataType) for field in schema]
        if key_col in df.columns:
            return df.select(*typed_cols)
        return _number_in_file_order(df, key_col).select(*typed_cols, "file_name")


@dataclass(frozen=True)
class TextLines(_FileSource):
    """Text files read with the `till_export_lines` schema: (line_no, file_name, line_text)."""

    def read(self, spark: SparkSession, table: str = "till_export_lines") -> DataFrame:
        lines = _number_in_file_order(spark.read.text(self.path), "line_no")
        return lines.withColumnRenamed("value", "line_text").select(
            *SCHEMAS[table].names
        )


def _number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a direct file scan by file path, then by position within the file."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    numbered = number_rows(df.withColumn("_origin", sort_key), ["_origin"], output_col)
    return numbered.withColumn("file_name", col("_origin.file_path")).drop("_origin")
