"""Helpers for building source tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fornada.definitions import sql_definition
from fornada.sources.catalog import Sources
from fornada.sources.schemas import SCHEMAS


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every source table as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct), struct)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_query_plan(df: DataFrame, mode: str = "extended") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def capture_input_rows(
    monkeypatch, module: ModuleType, function_name: str
) -> list[list[Row]]:
    """Spy on a function and return a list that records its first argument's rows on each call."""
    calls = []
    original = getattr(module, function_name)

    def spy(df, *args, **kwargs):
        calls.append(df.collect())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return calls


def read_csv_rows(csv_dir: str | Path) -> list[dict[str, str]]:
    """Read all CSV part files under `csv_dir` using the standard library parser."""
    records = []
    for path in sorted(Path(csv_dir).rglob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, strict=True)
    return records


def with_extra_rows(sources: Sources, **tables: Sequence[tuple]) -> Sources:
    """Return `sources` with extra rows appended to the given tables."""
    extra_dfs = {
        name: create_df(sources.spark, SCHEMAS[name], rows)
        for name, rows in tables.items()
    }
    return sources.using(
        **{name: sources[name].union(df) for name, df in extra_dfs.items()}
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, sql_definition(name)).to_pylist()


def query_facts(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the accepted line items available as the `facts` CTE."""
    table = run_sql(data_dir, f"WITH facts AS ({sql_definition('facts')}) {query}")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_definition(actual: pa.Table, data_dir: str, name: str) -> None:
    """Assert that columns, types and rows match the SQL definition, ignoring row order."""
    expected = run_sql(data_dir, sql_definition(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_keys = [
        (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
    ]
    return exact_keys + [
        (True, v) if isinstance(v, float) and v == v else (v != v, 0) for v in row
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-9)
    return ours == theirs
