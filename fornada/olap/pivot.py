"""Sales pivot tables over two levels, in long format, in wide format and as CSV sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    format_string,
    get,
    inline,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from fornada.functions.periods import GRAINS, period_label
from fornada.olap.cube import Cube, validate_levels
from fornada.olap.reports import total_sales
from fornada.operators.joins import lookup_join
from fornada.operators.numbering import number_rows
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Release, Warehouse

PIVOT_LEVELS = ("store", "product", "document_type", "month", "year")
ROW_HEADER = "Linha"
SHEET_COLUMNS = 1_000
SHEET_ROWS = 20_000


def cells(cube: Cube, *pairs: tuple[str, str]) -> DataFrame:
    """Aggregate sales by `row_dim` and `col_dim` for each (row level, column level) in one pass.

    Members are identified by name or period label. Null names become empty strings.
    """
    for pair in pairs:
        validate_levels(*pair)
    levels = list(dict.fromkeys(level for pair in pairs for level in pair))
    # Fill null members first, so a null can only mean a level excluded from the grouping set.
    totals = cube.partial_totals(*levels).fillna("", levels)
    unique_pairs = dict.fromkeys(tuple(sorted(pair)) for pair in pairs)
    grouped = totals.groupingSets([list(pair) for pair in unique_pairs], *levels)
    cell_keys = [
        when(
            col(row_level).isNotNull() & col(col_level).isNotNull(),
            struct(
                lit(row_level).alias("row_level"),
                lit(col_level).alias("col_level"),
                _label(row_level).alias("row_dim"),
                _label(col_level).alias("col_dim"),
            ),
        )
        for row_level, col_level in dict.fromkeys(pairs)
    ]
    summed = grouped.agg(F.sum("cents").alias("cents"))
    return summed.select(inline(array(*cell_keys)), total_sales()).dropna(
        subset="row_level"
    )


def matrix(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot one level pair's cells to `row_dim` plus a zero-filled column per given member.

    Use this when the members are known, such as stores. To derive them from the data, see `strips`.
    """
    amounts = (
        F.max(when(col("col_dim") == name, col("total_sales"))) for name in columns
    )
    pivoted = cells_df.groupBy("row_dim").agg(*map(zeroifnull, amounts))
    return pivoted.toDF("row_dim", *columns)


def export_matrix(wide_df: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Publish a `matrix` as CSV files in row order, each with a header and the row label first."""
    # Member names may contain dots or backticks, so use positional aliases until the write.
    members = wide_df.columns[1:]
    aliases = [f"_{position}" for position in range(len(members))]
    sorted_df = wide_df.toDF(ROW_HEADER, *aliases).orderBy(ROW_HEADER)
    formatted = sorted_df.select(
        ROW_HEADER, *(_format_total(col(name)) for name in aliases)
    )
    warehouse.replace(name, formatted.toDF(ROW_HEADER, *members), "csv")


def strips(cells_df: DataFrame, width: int = SHEET_COLUMNS) -> DataFrame:
    """Build the zero-filled matrix for one level pair, supporting any size and any member names.

    Rows and columns are ordered lexicographically. Each row (`row_dim`, 1-based `row_no`) is split
    into strips: chunks of `width` columns with a 0-based `across` index. Each strip has parallel
    `col_dims` and `total_sales` arrays. `cells_df` is read several times, so materialize it first.
    """
    columns = number_rows(
        cells_df.select("col_dim").distinct(), ["col_dim"], "position", 0
    )
    columns = columns.withColumns(
        {
            "across": floor(col("position") / width),
            "position": (col("position") % width).cast("int"),
        }
    )
    column_names = sort_array(collect_list(struct("position", "col_dim")))["col_dim"]
    headers = stage(
        columns.groupBy("across").agg(column_names.alias("col_dims")), "headers"
    )

    indexed_cells = lookup_join(
        cells_df, columns, ["col_dim"], spread_by=["row_dim"], how="inner"
    )
    sorted_cells = sort_array(collect_list(struct("position", "total_sales")))
    sparse_strips = indexed_cells.groupBy("across", "row_dim").agg(
        sorted_cells.alias("sold")
    )
    rows = number_rows(cells_df.select("row_dim").distinct(), ["row_dim"], "row_no")
    last_strip_index = lit(max(headers.count() - 1, 0)).cast("bigint")
    grid = rows.withColumn("across", explode(sequence(lit(0), last_strip_index)))
    all_strips = grid.join(sparse_strips, ["across", "row_dim"], "left")
    labeled = lookup_join(
        all_strips, headers, ["across"], spread_by=["row_no"], sample_from=grid
    )
    amounts = _fill_gaps_with_zeros(coalesce("sold", array()), size("col_dims"))
    return labeled.select(
        "row_no", "row_dim", "across", "col_dims", amounts.alias("total_sales")
    )


def build_sheet_lines(strips_df: DataFrame, height: int = SHEET_ROWS) -> DataFrame:
    """Format `strips` as CSV lines, in sheets (`across`, `down`) of `height` rows plus a header."""
    row_index = col("row_no") - 1
    line_no = row_index % height + 1

    def build_line(number: Column, label: Column, fields: Column) -> Column:
        return struct(
            number.alias("line_no"), concat_ws(",", label, fields).alias("line")
        )

    body = build_line(
        line_no,
        _quote_csv_field(col("row_dim")),
        transform("total_sales", _format_total),
    )
    header = build_line(
        line_no - 1, lit(ROW_HEADER), transform("col_dims", _quote_csv_field)
    )
    lines = when(line_no == 1, array(header, body)).otherwise(array(body))
    return strips_df.select(
        "across", floor(row_index / height).alias("down"), inline(lines)
    )


def export_sheets(lines: DataFrame, warehouse: Warehouse, name: str) -> Release:
    """Publish `build_sheet_lines` output as one file per sheet, under `across=<n>/down=<n>`."""
    partition_cols = ["across", "down"]
    sorted_df = lines.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    table = warehouse.write(
        name, sorted_df.select(*partition_cols, "line"), partition_cols, "text"
    )
    return warehouse.current().followed_by([table]).publish()


def _fill_gaps_with_zeros(entries: Column, width: Column) -> Column:
    """Expand sorted (position, total_sales) entries into a dense, zero-filled array in one pass."""

    def zeros_before(position: Column, index: Column) -> Column:
        previous_position = coalesce(get(entries, index - 1)["position"], lit(-1))
        return array_repeat(lit(0.0), position - previous_position - 1)

    def pad_cell(cell: Column, index: Column) -> Column:
        return array_append(zeros_before(cell["position"], index), cell["total_sales"])

    return concat(
        flatten(transform(entries, pad_cell)), zeros_before(width, size(entries))
    )


def _label(level: str) -> Column:
    return period_label(col(level), level) if level in GRAINS else col(level)


def _format_total(total: Column) -> Column:
    """Format with two decimals. Totals are already rounded to the cent, so no rounding occurs."""
    return format_string("%.2f", total)


def _quote_csv_field(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
