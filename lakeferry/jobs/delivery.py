"""Deliver fetched JSON to one typed table per entity, partitioned by arrival time."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.columns import deduplicate_column_names
from lakeferry.operators import conversion
from lakeferry.operators.frames import empty_frame, union_all
from lakeferry.parallel import Outcomes, for_each_table
from lakeferry.sinks.files import (
    get_file_system,
    encode_path_segment,
    unglobbed,
    unique_name,
)
from lakeferry.sinks.partitioned import (
    DAILY_PARTITIONS,
    ErrorOutput,
    PartitionedOutput,
    AffectedPartitions,
    with_date_parts,
)
from lakeferry.sinks.scratch import (
    materialize,
    split_by,
    temporary_scratch,
    writer_without_success_marker,
)
from lakeferry.sinks.table import verify_count

# The only entity table column that is neither a declared column nor a partition column.
RESPONSE_ID = "response_id"
# A store's data and error folders, and the folders for verified replacements and replaced tables.
OUTPUT, ERRORS = "output", "errors"
_VERIFIED, _REPLACED = "_verified", "_replaced"
# Sidecar file in a table's folder, listing the columns added beyond the declared schema.
_ADDED_COLUMNS_FILE = "_added_columns.json"
# Keeping one file open per entity lets a task split responses without sorting their bodies.
_MAX_OPEN_FILES = 64

_RESPONSE_COLUMNS = {
    RESPONSE_ID: "bigint",
    "entity": "string",
    "record_id": "string",
    "url": "string",
    "received_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
_ERROR_COLUMNS = _RESPONSE_COLUMNS | {"error_type": "string", "folder": "string"}
_REPAIRS_SCHEMA = f"""{RESPONSE_ID} bigint, entity string, record_id string, column_name string,
    declared_type string, found_kind string"""


class EntityStore:
    """Entity tables under `root/output` and quarantined responses under `root/errors`.

    Every version of a record is kept. Responses are deduplicated, so delivery is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: conversion.Schemas,
        date_parts: Sequence[str] = DAILY_PARTITIONS,
    ):
        self.spark = spark
        self.schemas = schemas
        self.date_parts = date_parts
        self.output = f"{root}/{OUTPUT}"
        self._root = root
        self._files = get_file_system(spark, root)
        self._errors = ErrorOutput(spark, f"{root}/{ERRORS}", date_parts)

    def deliver(self, responses: DataFrame, entity: str | None = None) -> Outcomes:
        """Write valid responses for one or all declared entities, and quarantine the invalid ones."""
        selected_df = responses.where(F.col("entity").isin(self.entities(entity)))
        with temporary_scratch(self.spark):
            converted = self._convert_all(selected_df.select(*_RESPONSE_COLUMNS))
            written = (
                self._write_all(converted.succeeded)
                if converted.succeeded
                else Outcomes()
            )
        return Outcomes(
            dict.fromkeys(written.succeeded), converted.failed | written.failed
        )

    def quarantine(self, responses: DataFrame, error_type: str | None = None) -> None:
        """Write only invalid responses, optionally of one `error_type`. Includes undeclared entities."""
        error_filter = (
            F.col("error_type") == error_type
            if error_type
            else F.isnotnull("error_type")
        )
        errors_df = conversion.classify_errors(
            self._dated(responses), self.schemas
        ).where(error_filter)
        with temporary_scratch(self.spark):
            self._write_errors(materialize(errors_df))

    def repair(self) -> DataFrame:
        """Write quarantined type mismatches to their arrival date partitions, nulling invalid columns.

        Returns one row per response and invalid column.
        """
        mismatched_df = materialize(
            self.read_errors().where(F.col("error_type") == "misfit")
        )

        def repair_entity(entity: str) -> DataFrame:
            converted_df = self._convert(mismatched_df, entity)
            self._write_records(entity, converted_df)
            return converted_df.select(
                RESPONSE_ID, "entity", "record_id", F.inline("faults")
            )

        column_errors = for_each_table(
            repair_entity, _get_distinct_entities(mismatched_df)
        ).or_raise()
        return union_all(
            [empty_frame(self.spark, _REPAIRS_SCHEMA), *column_errors.values()]
        )

    def entities(self, entity: str | None = None) -> list[str]:
        """Return all declared entities, or only `entity` if given."""
        if entity is not None and entity not in self.schemas:
            raise KeyError(f"{entity} is no declared entity")
        return list(self.schemas) if entity is None else [entity]

    def columns(self, entity: str) -> dict[str, str]:
        """Return the declared columns and types, followed by those added through schema evolution."""
        return {**self.schemas[entity], **self._added_columns(entity)}

    def stored_names(self, names: Iterable[str]) -> list[str]:
        """Return the physical column names. For example, one that collides with `day` becomes `day_`."""
        return deduplicate_column_names(names, taken=[RESPONSE_ID, *self.date_parts])

    def read(self, entity: str) -> DataFrame:
        """Read an entity table with its `columns`, `response_id` and zero-padded partition columns."""
        columns = self.columns(entity)
        physical_columns = dict(zip(self.stored_names(columns), columns.values()))
        return self._table(entity).read(
            self._with_parts(physical_columns | {RESPONSE_ID: "bigint"})
        )

    def read_errors(self) -> DataFrame:
        """Read the quarantined responses, each with its `error_type` and `folder`."""
        return self._errors.read(self._with_parts(_ERROR_COLUMNS))

    def replace(
        self, entity: str, df: DataFrame, added_columns: Mapping[str, str]
    ) -> None:
        """Replace a table with the same rows plus `added_columns`, archiving the old files.

        The swap is committed once the new folder is verified; any later table access completes it.
        """
        output_df = df.hint("rebalance", *self.date_parts)
        output_df = output_df.sortWithinPartitions(*self.date_parts, RESPONSE_ID)
        with self._files.temporary_folder(self._root, "_staging") as staging_dir:
            staged_path = f"{staging_dir}/rows"
            writer_without_success_marker(output_df).parquet(
                staged_path, None, list(self.date_parts), "snappy"
            )
            staged_df = self.spark.read.schema(df.schema).parquet(
                unglobbed(staged_path)
            )
            verify_count(staged_df, self.read(entity).count(), self._path(entity))
            columns_json = json.dumps({**self._added_columns(entity), **added_columns})
            self._files.create_text(
                f"{staged_path}/{_ADDED_COLUMNS_FILE}", columns_json
            )
            self._files.make_folder(f"{self._root}/{_VERIFIED}")
            self._files.move(
                staged_path, f"{self._root}/{_VERIFIED}/{encode_path_segment(entity)}"
            )
        self._path(entity)

    def _dated(self, responses: DataFrame) -> DataFrame:
        return with_date_parts(
            responses.select(*_RESPONSE_COLUMNS), "received_at", self.date_parts
        )

    def _write_all(self, entity_dfs: Mapping[str, DataFrame]) -> Outcomes:
        """Append each entity's records, then errors for those that succeed, reusing partition counts."""
        key_dfs = [
            df.select(RESPONSE_ID, *self._errors.parts) for df in entity_dfs.values()
        ]
        table_partitions = {entity: {} for entity in entity_dfs}
        error_partitions = {}
        for partition_values, stats in self._errors.touched_by(
            union_all(key_dfs)
        ).items():
            *date_values, error_type, entity = partition_values
            if error_type:
                error_partitions[partition_values] = stats
            else:
                table_partitions[entity][tuple(date_values)] = stats

        def write_entity(entity: str) -> DataFrame:
            return self._deliver_entity(
                entity_dfs[entity], entity, table_partitions[entity]
            )

        results = for_each_table(write_entity, entity_dfs)
        if results.succeeded and error_partitions:
            # Materialize the union, or Spark would join each entity's errors to all stored keys.
            errors_df = materialize(union_all(list(results.succeeded.values())))
            self._write_errors(errors_df, None if results.failed else error_partitions)
        return results

    def _deliver_entity(
        self, converted_df: DataFrame, entity: str, partitions: AffectedPartitions
    ) -> DataFrame:
        """Append an entity's valid records to its table and return its invalid responses."""
        self._write_records(
            entity, converted_df.where(F.isnull("error_type")), partitions
        )
        return converted_df.where(F.isnotnull("error_type")).drop("record", "faults")

    def _convert_all(self, responses: DataFrame) -> Outcomes:
        """Convert responses to typed records per entity, scanning the bodies at most twice."""
        entities = _get_distinct_entities(responses)
        if len(entities) <= 2:
            return for_each_table(partial(self._convert, responses), entities)
        with split_by(responses, "entity", entities, _MAX_OPEN_FILES) as entity_dfs:
            return for_each_table(
                lambda entity: self._convert(entity_dfs[entity], entity), entities
            )

    def _convert(self, responses: DataFrame, entity: str) -> DataFrame:
        """Convert one entity's responses to typed records, keeping the raw body only for errors."""
        entity_df = self._dated(responses.where(F.col("entity") == entity))
        body = F.when(F.isnotnull("error_type"), F.col("body"))
        return materialize(
            conversion.convert_responses(entity_df, self.columns(entity)).withColumn(
                "body", body
            )
        )

    def _write_records(
        self,
        entity: str,
        converted_df: DataFrame,
        partitions: AffectedPartitions | None = None,
    ) -> None:
        data_cols = self.stored_names(self.columns(entity))
        meta_cols = [RESPONSE_ID, *self.date_parts]
        self._table(entity).append_new(
            converted_df.select("record", *meta_cols),
            lambda df: df.select(F.inline(F.array("record")), *meta_cols).toDF(
                *data_cols, *meta_cols
            ),
            partitions,
        )

    def _write_errors(
        self, errors_df: DataFrame, partitions: AffectedPartitions | None = None
    ) -> None:
        date_segments = (F.concat(F.lit(f"{part}="), part) for part in self.date_parts)
        folder = F.concat_ws(
            "/", F.lit(ERRORS), "entity", *date_segments, "error_type", F.lit("")
        )
        output_df = errors_df.withColumn("folder", folder).select(
            *_ERROR_COLUMNS, *self.date_parts
        )
        self._errors.append_new(output_df, touched=partitions)

    def _table(self, entity: str) -> PartitionedOutput:
        return PartitionedOutput(
            self.spark, self._path(entity), self.date_parts, [RESPONSE_ID]
        )

    def _path(self, entity: str) -> str:
        """Return the table's path, first moving any verified replacement into place."""
        name = encode_path_segment(entity)
        path = f"{self.output}/{name}"
        verified_path = f"{self._root}/{_VERIFIED}/{name}"
        if self._files.exists(verified_path):
            if self._files.exists(path):
                self._files.make_folder(f"{self._root}/{_REPLACED}")
                self._files.move(path, f"{self._root}/{_REPLACED}/{unique_name(name)}")
            self._files.move(verified_path, path)
        return path

    def _added_columns(self, entity: str) -> dict[str, str]:
        path = f"{self._path(entity)}/{_ADDED_COLUMNS_FILE}"
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )

    def _with_parts(self, columns: Mapping[str, str]) -> str:
        return conversion.columns_to_ddl(
            {**columns, **dict.fromkeys(self.date_parts, "string")}
        )


def _get_distinct_entities(responses: DataFrame) -> list[str]:
    return [row.entity for row in responses.select("entity").distinct().collect()]
