"""Read Parquet footers on the executors without scanning row data."""

import json
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.operators.frames import SOURCE_NAME

_FOOTER_SCHEMA = (
    "footer array<struct<name:string,data_type:string>>, footer_rows bigint"
)
_SPARK_SCHEMA_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def with_footers(files: DataFrame) -> DataFrame:
    """Add `footer` and `footer_rows` for each `path`; both are null for missing or invalid files."""
    footer_schema = StructType.fromDDL(_FOOTER_SCHEMA)
    arrow_schema = to_arrow_schema(footer_schema)

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_fs = cache(_get_filesystem)
        for batch in batches:
            records = [
                _read_footer_if_exists(get_fs, path)
                for path in batch["path"].to_pylist()
            ]
            footers = pa.RecordBatch.from_pylist(records, arrow_schema)
            names = batch.schema.names + footers.schema.names
            yield pa.RecordBatch.from_arrays(batch.columns + footers.columns, names)

    return files.mapInArrow(read_footers, StructType([*files.schema, *footer_schema]))


def _get_filesystem(scheme: str, authority: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), ""
    # Arrow doesn't recognize Hadoop's s3a scheme.
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}"
    )


def _read_footer_if_exists(get_fs, path: str | None) -> dict:
    """Read a footer, tolerating files that compaction has deleted since they were listed."""
    try:
        return _read_footer(get_fs, path) if path else {}
    except FileNotFoundError:
        return {}


def _read_footer(get_fs, path: str) -> dict:
    scheme, _, rest = path.partition(":")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    fs, base_path = get_fs(scheme, authority)
    # File access errors must fail the task; only corrupt files are treated as unreadable.
    with fs.open_input_file(f"{base_path.rstrip('/')}/{relative_path}") as source:
        try:
            parquet = pyarrow.parquet.ParquetFile(source)
        except (pa.ArrowInvalid, OSError) as error:
            # Arrow reports a corrupt footer as an OSError that mentions Thrift.
            if isinstance(error, OSError) and "thrift" not in str(error):
                raise
            return {}
        spark_schema = json.loads(
            (parquet.metadata.metadata or {}).get(_SPARK_SCHEMA_METADATA_KEY, "{}")
        )
        source_names = {
            f["name"]: f["metadata"].get(SOURCE_NAME)
            for f in spark_schema.get("fields", [])
        }
        footer = [
            {
                "name": source_names.get(field.name) or field.name,
                "data_type": _get_type_name(field.type),
            }
            for field in parquet.schema_arrow
        ]
        return {"footer": footer, "footer_rows": parquet.metadata.num_rows}


def _get_type_name(arrow_type: pa.DataType) -> str:
    if isinstance(arrow_type, pa.BaseExtensionType):
        return arrow_type.extension_name.removeprefix("arrow.")
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)
