"""Raw warehouse tables: load timestamp first, source columns as strings, additive-only schemas."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.clock import timestamp_ntz_lit, since_epoch
from lakeferry.functions.columns import column, deduplicate_column_names, quoted
from lakeferry.functions.text import as_text, cast_lossless
from lakeferry.operators.raw import (
    FILE_ID,
    LOADED_AT,
    ROW_NO,
    op_first,
    find_op_column,
    cast_to_string,
)
from lakeferry.sinks.files import encode_path_segment
from lakeferry.sinks.table import Batch, ConcurrentWriteError, Table, Version

# Lineage columns are stored in a raw table's data files but are not part of its schema.
LINEAGE_FIELDS = (StructField(FILE_ID, LongType()), StructField(ROW_NO, IntegerType()))

# Takes a mapping of source to stored column names. Returns those columns as strings, plus the
# lineage columns. A column with no exact name match in the source is null.
TextSource = Callable[[Mapping[str, str]], DataFrame]


class RawColumn(NamedTuple):
    """A column definition in the warehouse catalog."""

    name: str
    ordinal: int
    data_type: str

    def stored_as(self, name: str, data_type: DataType) -> StructField:
        """Return a StructField with this column definition in its metadata."""
        return StructField(name, data_type, metadata={"declared": self._asdict()})


class RawTable(Table):
    """An append-only history of a source table, with row-level lineage to the lake files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_change: Callable[[], None] | None = None,
    ):
        super().__init__(spark, path)
        self._on_change = on_change

    def columns(self) -> list[RawColumn]:
        """Return the column definitions, or an empty list if the table doesn't exist."""
        return _declared_columns(self.version().schema)

    def stored_names(self) -> dict[str, str]:
        """Map declared to stored column names. They differ only on case-insensitive collisions."""
        return _stored_names(self.version().schema)

    def define(self, columns: Sequence[RawColumn]) -> None:
        """Create an empty table if it doesn't exist."""
        if not (base := self.version()).number:
            self._commit(base, schema=_extend_schema(base.schema, columns))

    def widen(self, names: Sequence[str]) -> None:
        """Add missing columns as strings without rewriting data, creating the table if needed."""
        while True:
            base = self.version()
            schema = raw_schema(names, base.schema)
            if len(schema) == len(base.schema):
                return
            with suppress(ConcurrentWriteError):
                self._commit(base, schema=schema)

    def load(
        self,
        sources: Sequence[TextSource],
        now: datetime,
        batch: Batch | None = None,
        names: Sequence[str] | None = None,
    ) -> None:
        """Append rows, matching columns by name.

        If the source's column `names` are given, missing columns are added first, in sorted order.
        A missing table is created from them, but only if the load succeeds. Without `names`, the
        schema is unchanged and extra source columns are dropped. A value that can't be cast to a
        retyped column's type becomes null, and its row is saved to that column's `rejects` table.
        """
        if names is None:
            schema = self._existing().schema
        elif self.exists():
            # The source's op column maps to the table's op column, even if their names differ.
            data_columns = sorted(
                map(_declared_name, set(names) - {find_op_column(names)})
            )
            self.widen(op_first([*self.stored_names(), *data_columns]))
            schema = self.version().schema
        else:
            schema = raw_schema(map(_declared_name, op_first(names)))
        self.append(self._fitted(sources, schema, now, batch), batch, schema)

    def reload(
        self,
        sources: Sequence[TextSource],
        names: Iterable[str],
        now: datetime,
        expected_rows: int,
    ) -> None:
        """Overwrite the table's schema and data with the source columns in `names`."""
        schema = raw_schema(map(_declared_name, names))
        self.replace(self._fitted(sources, schema, now), expected_rows, schema)

    def read_with_lineage(self, version: Version | None = None) -> DataFrame:
        """Read the table with `_file_id` and `_row_no`, which are null if the file is unknown."""
        version = self._existing(version)
        return self._scan(self._file_schema(version), version.parts)

    def rejects(self, name: str) -> Table:
        """Return the table of rows, stored as strings, that failed the cast for column `name`."""
        return Table(self.spark, f"{self.path}/rejects/{encode_path_segment(name)}")

    def convert_or_reject(
        self, df: DataFrame, name: str, target: StructField, batch: Batch | None
    ) -> Column:
        """Cast column `name` to the `target` type, appending rows that fail to its `rejects`."""
        value = column(target.name)
        converted = cast_lossless(
            value, df.schema[target.name].dataType, target.dataType
        )
        rejected_df = df.where(value.isNotNull() & converted.isNull())
        if not self.rejects(name).exists() or not rejected_df.isEmpty():
            self.rejects(name).append(
                cast_to_string(rejected_df, keep=[FILE_ID, ROW_NO]), batch
            )
        return converted

    def _fitted(
        self,
        sources: Sequence[TextSource],
        schema: StructType,
        now: datetime,
        batch: Batch | None = None,
    ) -> Iterator[DataFrame]:
        """Yield each source conformed to the table schema, opening one source at a time."""
        names = _stored_names(schema)
        loaded_at_col = names.pop(LOADED_AT, None)
        for index, source in enumerate(sources):
            df = source(
                {_source_name(name): stored_name for name, stored_name in names.items()}
            )
            if loaded_at_col:
                df = df.withColumn(
                    loaded_at_col, _load_time(now, schema[loaded_at_col].dataType)
                )
            source_batch = batch and Batch(f"{batch.writer}-{index}", batch.position)
            cast_columns = {
                stored_name: self.convert_or_reject(
                    df, name, schema[stored_name], source_batch
                )
                for name, stored_name in names.items()
                if schema[stored_name].dataType != StringType()
            }
            yield df.withColumns(cast_columns).select(
                *map(quoted, schema.names), FILE_ID, ROW_NO
            )

    def _commit(self, base: Version, **changes) -> Version:
        version = super()._commit(base, **changes)
        if self._on_change:
            self._on_change()
        return version

    def _file_schema(self, version: Version) -> StructType:
        return StructType([*version.schema, *LINEAGE_FIELDS])


def raw_schema(names: Iterable[str], base: StructType | None = None) -> StructType:
    """Extend `base` with any missing `names`. A new schema starts with the load timestamp."""
    base = base or _extend_schema(
        StructType(), [RawColumn(LOADED_AT, 1, "TIMESTAMP_NTZ")]
    )
    ordinals = {
        column_def.name: column_def.ordinal for column_def in _declared_columns(base)
    }
    missing = [name for name in dict.fromkeys(names) if name not in ordinals]
    numbered = enumerate(missing, max(ordinals.values()) + 1)
    return _extend_schema(
        base, [RawColumn(name, ordinal, "STRING") for ordinal, name in numbered]
    )


def _declared_columns(schema: StructType) -> list[RawColumn]:
    """Read column definitions from field metadata, or infer them for adopted Parquet data."""
    return [
        (
            RawColumn(**field.metadata["declared"])
            if "declared" in field.metadata
            else RawColumn(field.name, ordinal, field.dataType.simpleString())
        )
        for ordinal, field in enumerate(schema, 1)
    ]


def _stored_names(schema: StructType) -> dict[str, str]:
    return {
        col.name: name for col, name in zip(_declared_columns(schema), schema.names)
    }


def _extend_schema(schema: StructType, columns: Sequence[RawColumn]) -> StructType:
    reserved_names = [*schema.names, FILE_ID, ROW_NO]
    names = deduplicate_column_names((col.name for col in columns), reserved_names)
    new_fields = [
        col.stored_as(name, _stored_type(col)) for name, col in zip(names, columns)
    ]
    return StructType([*schema, *new_fields])


def _stored_type(column_def: RawColumn) -> DataType:
    """Return the storage type. Only the load timestamp is typed; source columns are strings."""
    data_type = column_def.data_type.upper()
    if column_def.name != LOADED_AT or not data_type.startswith("TIMESTAMP"):
        return StringType()
    return (
        TimestampNTZType() if data_type.startswith("TIMESTAMP_NTZ") else TimestampType()
    )


def _declared_name(source_name: str) -> str:
    """Append `_` to `LOADED_AT` and its underscore-suffixed variants to avoid name collisions."""
    return re.sub(rf"\A{LOADED_AT}(_*)\Z", rf"{LOADED_AT}_\1", source_name)


def _source_name(declared_name: str) -> str:
    return re.sub(rf"\A{LOADED_AT}_(_*)\Z", rf"{LOADED_AT}\1", declared_name)


def _load_time(now: datetime, data_type: DataType) -> Column:
    """Return the load timestamp as `data_type`; some tables still use a string or zoned type."""
    match data_type:
        case TimestampType():
            return F.timestamp_micros(since_epoch(timestamp_ntz_lit(now)))
        case StringType():
            return as_text(timestamp_ntz_lit(now), TimestampNTZType())
    return timestamp_ntz_lit(now)
