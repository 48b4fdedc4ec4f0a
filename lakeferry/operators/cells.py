"""Store rows from many tables in one DataFrame and pivot them back to named columns.

A *lake row* has `file_id`, `row_no`, the three columns that all replicated tables share (`op`,
`updated`, `id`) and `cells`: the file's remaining columns in order, as (name, val) string pairs.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lakeferry.functions.columns import ColumnOrName, quoted
from lakeferry.functions.text import as_text
from lakeferry.operators.frames import with_source_names
from lakeferry.operators.raw import FILE_ID, OP, ROW_NO, find_op_column

# Shared column names as they appear in source files.
SHARED_COLUMNS = (OP, "updated", "id")
_CELL_TYPE = "struct<name:string,val:string>"
CELLS = f"array<{_CELL_TYPE}>"


def text_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Convert lake rows to string columns with lineage. `columns` maps source to output names."""
    shared = {
        find_op_column(columns): F.col("op"),
        "updated": as_text(F.col("updated"), TimestampNTZType()),
        "id": F.col("id").cast("string"),
    }
    shared_names = [name for name in columns if name in shared]
    cell_names = [name for name in columns if name not in shared]
    df = rows.select(
        "file_id", "row_no", *map(shared.get, shared_names), *_cell_values(cell_names)
    )
    return df.toDF(
        FILE_ID, ROW_NO, *(columns[name] for name in shared_names + cell_names)
    )


def cells_to_columns(
    rows: DataFrame,
    shared: Sequence[str],
    names: Sequence[str],
    passthrough: Sequence[Column] = (),
) -> DataFrame:
    """Select the typed `shared` columns, one string column per cell name, and `passthrough`."""
    pivoted_df = rows.select(
        *map(str.lower, shared), *_cell_values(names), *passthrough
    )
    return with_source_names(pivoted_df, [*shared, *names])


def own_names(
    names: Iterable[str], shared: Sequence[str] = SHARED_COLUMNS
) -> list[str]:
    """Return a file's column names, excluding the shared columns."""
    return [name for name in names if name not in shared and name.lower() != OP.lower()]


def to_cells(values: Mapping[str, Column]) -> Column:
    """Pack named string values into an array of cells."""
    cells = (F.struct(F.lit(name), value) for name, value in values.items())
    return F.array(*(cell.cast(_CELL_TYPE) for cell in cells)).cast(CELLS)


def non_null_cells(values: Mapping[str, Column]) -> Column:
    """Return the cells with non-null values, sorted by name in code point order."""
    cells = to_cells({name: values[name] for name in sorted(values)})
    return F.filter(cells, lambda cell: cell["val"].isNotNull())


def collect_column_names_by_table(
    rows: DataFrame, by: str, names: ColumnOrName
) -> dict[str, list[str]]:
    """Collect each table's distinct `names` entries, sorted by earliest position, then name.

    Only schema metadata is collected to the driver: one row per table and column.
    """
    schemas_df = rows.select(by, names).toDF("table", "names").distinct()
    column_rows = (
        schemas_df.select(
            "table", F.posexplode_outer("names").alias("position", "name")
        )
        .groupBy("table", "name")
        .agg(F.min("position").alias("position"))
        .collect()
    )
    columns_by_table: dict[str, list[str]] = {row.table: [] for row in column_rows}
    named_rows = [row for row in column_rows if row.name is not None]
    for row in sorted(named_rows, key=lambda row: (row.position, row.name)):
        columns_by_table[row.table].append(row.name)
    return columns_by_table


def count_non_null_values(columns: Iterable[str]) -> Column:
    """Count the non-null values across `columns` in each row."""
    null_checks = ", ".join(["true", *(f"isnull({quoted(name)})" for name in columns)])
    return F.expr(f"size(array_remove(array({null_checks}), true))")


def _cell_values(names: Sequence[str]) -> list[Column]:
    """Build a projection with one column per name: the cell's value, or null if it is missing.

    A single generator produces all columns. A lookup per column would compile to a method that is
    too long for the JVM to optimize once a table has a few dozen columns.
    """

    def extract(cells: Column) -> Column:
        return F.struct(*(F.try_element_at(cells, F.lit(name)) for name in names))

    return (
        [F.inline(F.transform(F.array(F.map_from_entries("cells")), extract))]
        if names
        else []
    )
