"""Create, union and profile DataFrames."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.functions.columns import column, deduplicate_column_names, quoted
from lakeferry.functions.text import as_text
from lakeferry.parallel import parallel_map

# From narrowest to widest.
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Column metadata key for the original source name; also persisted in Parquet footers.
SOURCE_NAME = "source_name"


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a relation whose size the optimizer knows, for metadata such as table definitions."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame by scanning zero files, which launches no tasks."""
    return spark.read.schema(schema).parquet()


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    if len(dfs) < 2:
        return dfs[0]
    # A balanced union tree keeps plan analysis near linear for hundreds of DataFrames.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def read_and_union_tables(
    spark: SparkSession,
    reader: Callable[[str], DataFrame],
    names: Iterable[str],
    schema: str,
) -> DataFrame:
    """Read zero or more tables with `reader` and union them under one DDL `schema`.

    The schema's first column holds the table name; `reader` supplies the rest.
    """
    empty_df = empty_frame(spark, schema)
    table_col, *data_cols = empty_df.columns

    def read_with_table_name(name: str) -> DataFrame:
        return reader(name).select(F.lit(name).alias(table_col), *data_cols)

    return union_all(parallel_map(read_with_table_name, names) or [empty_df])


def source_names(df: DataFrame) -> dict[str, str]:
    """Map each source column name to its name in the DataFrame."""
    return {
        field.metadata.get(SOURCE_NAME, field.name): field.name for field in df.schema
    }


def with_source_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns to the source `names`, which may differ only in case.

    Spark treats such names as duplicates. A name that collides with any other column, including
    trailing ones, is disambiguated with underscores and the original is kept in column metadata.
    """
    remaining_cols = df.columns[len(names) :]
    stored_names = deduplicate_column_names(names, taken=remaining_cols)
    annotated_cols = [
        (
            quoted(stored_name)
            if field.metadata.get(SOURCE_NAME, stored_name) == name
            else column(stored_name).alias(stored_name, metadata={SOURCE_NAME: name})
        )
        for field, name, stored_name in zip(df.schema, names, stored_names)
    ]
    return df.toDF(*stored_names, *remaining_cols).select(
        *annotated_cols, *map(quoted, remaining_cols)
    )


def union_with_type_widening(
    dfs: Sequence[DataFrame], carried: Sequence[str] = ()
) -> DataFrame:
    """Union DataFrames by exact source name, appending the `carried` columns common to all.

    On type conflicts, integers are widened and everything else is converted to string.
    """
    name_maps = [source_names(df.drop(*carried)) for df in dfs]
    column_types = defaultdict(set)
    for df, name_map in zip(dfs, name_maps):
        for name, stored in name_map.items():
            data_type = df.schema[stored].dataType.simpleString()
            column_types[name].add(
                "integer" if data_type in INTEGER_TYPES else data_type
            )
    conflicts = {name for name in column_types if len(column_types[name]) > 1}
    aliases = {name: f"c{index}" for index, name in enumerate(column_types)}

    def align_schema(df: DataFrame, name_map: dict[str, str]) -> DataFrame:
        values = [
            (
                as_text(column(col), df.schema[col].dataType)
                if name in conflicts
                else quoted(col)
            )
            for name, col in name_map.items()
        ]
        return df.select(*values, *carried).toDF(*map(aliases.get, name_map), *carried)

    union_df = union_all(list(map(align_schema, dfs, name_maps)))
    return with_source_names(
        union_df.select(*aliases.values(), *carried), list(aliases)
    )


def column_counts(df: DataFrame) -> DataFrame:
    """Return each column's `ordinal`, `data_type`, `row_count` and `filled_rows` in one scan."""
    # Passing columns as strings takes two JVM calls instead of thousands for a wide table.
    non_null = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in df.columns)})"
    )
    column_info = F.from_json(F.lit(json.dumps(df.dtypes)), "array<array<string>>")[
        F.col("index")
    ]
    agg_df = df.agg(F.count("*").alias("row_count"), non_null.alias("filled"))
    return agg_df.select(
        "row_count", F.posexplode("filled").alias("index", "filled_rows")
    ).select(
        column_info[0].alias("column_name"),
        (F.col("index") + 1).alias("ordinal"),
        column_info[1].alias("data_type"),
        "row_count",
        "filled_rows",
    )
