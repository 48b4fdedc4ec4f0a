"""Generate the source manifest of raw tables and freshness thresholds for data modelling tools."""

from json import dumps
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import json
from lakeferry.operators.frames import local_frame
from lakeferry.operators.raw import LOADED_AT
from lakeferry.plans.schema import manifest_type
from lakeferry.settings import ERROR_AFTER_HOURS, WARN_AFTER_HOURS
from lakeferry.sinks.catalog import ViewCatalog, catalog_identifier
from lakeferry.sinks.files import get_file_system, unique_name
from lakeferry.sinks.warehouse import Warehouse

_PUBLISHED_SCHEMA = """table_name string, identifier string, ordinal int, column_name string,
    data_type string, nullable boolean"""

_HEADER_TEMPLATE = """\
version: 2
sources:
  - name: {name}
    database: {database}
    schema: {schema}
    freshness:
      warn_after: {{count: {warn}, period: hour}}
      error_after: {{count: {error}, period: hour}}
    loaded_at_field: {loaded_at}
    description: Append-only raw tables, loaded from the lake.
    tables:"""


def write_manifest(
    columns_df: DataFrame,
    path: str,
    source_name: str = "lake",
    database: str = "warehouse",
    schema: str = "raw",
    warn_after_hours: int = WARN_AFTER_HOURS,
    error_after_hours: int = ERROR_AFTER_HOURS,
) -> None:
    """Write `manifest_columns` to a YAML file, keeping any existing file beside it as a hidden backup."""
    header = _HEADER_TEMPLATE.format(
        name=dumps(source_name),
        database=dumps(database),
        schema=dumps(schema),
        warn=warn_after_hours,
        error=error_after_hours,
        loaded_at=LOADED_AT,
    )
    text = "\n".join([header, *(_render_table_blocks(columns_df) or ["      []"]), ""])

    fs = get_file_system(columns_df.sparkSession, path)
    path = fs.qualified(path)
    if fs.exists(path):
        fs.move(path, f"{dirname(path)}/{unique_name('_replaced')}-{basename(path)}")
    fs.create_text(path, text)


def publish_tables(
    warehouse: Warehouse, database: str, manifest_path: str
) -> ViewCatalog:
    """Publish all raw tables as SQL views and write a manifest of their names and columns."""
    view_catalog = warehouse.publish(database)
    column_rows = [
        (
            name.lower(),
            catalog_identifier(name),
            ordinal,
            column,
            data_type.removesuffix("_ntz"),
            True,
        )
        for name in warehouse.table_names()
        for ordinal, (column, data_type) in enumerate(
            warehouse.table(name).read().dtypes, 1
        )
    ]
    columns_df = local_frame(warehouse.spark, column_rows, _PUBLISHED_SCHEMA)
    columns_df = columns_df.withColumn("data_type", manifest_type(F.col("data_type")))
    catalog_name = warehouse.spark.catalog.currentCatalog()
    write_manifest(columns_df, manifest_path, database=catalog_name, schema=database)
    return view_catalog


def _render_table_blocks(columns_df: DataFrame) -> list[str]:
    """Render a YAML block per table. JSON is valid YAML, so `to_json` safely escapes any name."""
    entry = F.to_json(
        F.struct(F.col("column_name").alias("name"), "data_type", "nullable")
    )
    line = F.concat(F.lit("          - "), entry).alias("line")
    lines = F.sort_array(F.collect_list(F.struct("ordinal", line)))["line"]
    title = F.concat(
        F.lit("      - name: "), json.as_string_literal(F.col("table_name"))
    )
    if "identifier" in columns_df.columns:
        identifier = json.as_string_literal(F.col("identifier"))
        title = F.concat(title, F.lit("\n        identifier: "), identifier)
    block = F.concat_ws("\n", "title", F.lit("        columns:"), lines)
    return [
        text
        for _, text in sorted(
            columns_df.groupBy(title.alias("title")).agg(block).collect()
        )
    ]
