"""Register delivered entity folders as Spark catalog tables, inferring schemas from their files."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

from lakeferry.functions.columns import quoted
from lakeferry.operators.conversion import columns_to_ddl
from lakeferry.parallel import Outcomes, for_each_table
from lakeferry.sinks.files import get_file_system, unglobbed


def recrawl(spark: SparkSession, root: str, database: str) -> Outcomes:
    """Drop the external tables in `database` and register each non-empty folder under `root`.

    Schemas are merged across all files, and every partition is registered. Returns the qualified
    table names. Only external tables are dropped, because that doesn't delete their data files.
    """
    fs = get_file_system(spark, root)
    root = fs.qualified(root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :root",
        {"root": root},
    )
    for table in spark.catalog.listTables(database):
        if table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {quoted(database)}.{quoted(table.name)}")
    folders = {unquote(name): f"{root}/{name}" for name in fs.names(root)}

    def register_table(entity: str) -> str:
        table_name = f"{quoted(database)}.{quoted(re.sub('[^A-Za-z0-9]', '_', entity))}"
        _create_table(spark, table_name, folders[entity])
        return table_name

    return for_each_table(
        register_table, [entity for entity in folders if fs.names(folders[entity])]
    )


def _create_table(spark: SparkSession, table_name: str, folder: str) -> None:
    partition_cols = _partition_columns(spark, folder)
    # Disable partition discovery, which would infer day=05 as the integer 5.
    df = spark.read.parquet(
        unglobbed(folder), mergeSchema=True, recursiveFileLookup=True
    )
    schema_ddl = columns_to_ddl(
        dict(df.dtypes) | dict.fromkeys(partition_cols, "string")
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))})"
        if partition_cols
        else ""
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {partition_clause} LOCATION :folder",
        {"folder": folder},
    )
    if partition_cols:
        spark.catalog.recoverPartitions(table_name)


def _partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer partition column names from the first nested path of `name=value` folders."""
    fs = get_file_system(spark, folder)
    partition_cols = []
    while "=" in (first_entry := next(iter(fs.names(folder)), "")):
        partition_cols.append(first_entry.partition("=")[0])
        folder = f"{folder}/{first_entry}"
    return partition_cols
