"""Widen entity tables by backfilling undeclared fields from the stored responses."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.jobs.catalog import recrawl
from lakeferry.jobs.delivery import RESPONSE_ID, EntityStore
from lakeferry.operators.calls import succeeded
from lakeferry.operators.conversion import undeclared_field_map
from lakeferry.operators.frames import union_all, read_and_union_tables
from lakeferry.parallel import Outcomes, for_each_table
from lakeferry.sinks.scratch import materialize, split_by, temporary_scratch


class _TableSnapshot(NamedTuple):
    """The rows and schema of an entity table before widening."""

    rows: DataFrame
    columns: Mapping[str, str]


def widen_entities(
    store: EntityStore, responses: DataFrame, database: str, entity: str | None = None
) -> Outcomes:
    """Add and backfill a string column per undeclared key, and return each table's new names.

    Tables without undeclared keys are not rewritten. If a row's response body is missing from
    `responses`, its new values cannot be determined, so that table fails and is left unchanged.
    """
    entities = store.entities(entity)
    snapshots = for_each_table(
        lambda name: _TableSnapshot(store.read(name), store.columns(name)), entities
    )
    with temporary_scratch(store.spark):
        extras = materialize(_extract_undeclared_fields(responses, snapshots.succeeded))
        results = _widen_all(store, snapshots.succeeded, extras)
    recrawl(store.spark, store.output, database).or_raise()
    return Outcomes(results.succeeded, snapshots.failed | results.failed)


def _widen_all(
    store: EntityStore, tables: Mapping[str, _TableSnapshot], extras: DataFrame
) -> Outcomes:
    entity_keys = (
        extras.select("entity", F.explode(F.map_keys("extras"))).distinct().collect()
    )
    to_widen = sorted({entity for entity, _ in entity_keys})
    with split_by(
        extras, "entity", to_widen, open_files=len(to_widen) + 1
    ) as extras_by_entity:

        def widen(entity: str) -> list[str]:
            if new_keys := sorted(
                key for key_entity, key in entity_keys if key_entity == entity
            ):
                _widen_table(
                    store, entity, tables[entity], extras_by_entity[entity], new_keys
                )
            return new_keys

        return for_each_table(widen, tables)


def _extract_undeclared_fields(
    responses: DataFrame, tables: Mapping[str, _TableSnapshot]
) -> DataFrame:
    """Extract the undeclared fields of every table row that has a response body, in one pass."""
    spark = responses.sparkSession
    id_schema = f"entity string, {RESPONSE_ID} bigint"
    delivered = read_and_union_tables(
        spark, lambda name: tables[name].rows, tables, id_schema
    )
    schemas = {name: table.columns for name, table in tables.items()}
    field_map = undeclared_field_map(F.col("body"), F.col("entity"), schemas)
    is_eligible = (
        succeeded() & F.col("entity").isin(list(tables)) & F.isnotnull(RESPONSE_ID)
    )
    parsed = responses.where(is_eligible).select(
        "entity", RESPONSE_ID, field_map.alias("extras")
    )
    # A single aggregation both deduplicates responses and drops those that were never delivered.
    return (
        union_all([parsed, delivered.withColumn("in_table", F.lit(True))])
        .groupBy("entity", RESPONSE_ID)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("extras", "in_table")
            )
        )
        .where(F.col("in_table") & F.isnotnull("extras"))
        .drop("in_table")
    )


def _widen_table(
    store: EntityStore,
    entity: str,
    table: _TableSnapshot,
    extras: DataFrame,
    new_keys: list[str],
) -> None:
    column_names = store.stored_names([*table.columns, *new_keys])[len(table.columns) :]
    new_columns = (
        F.col("extras")[key].alias(name) for key, name in zip(new_keys, column_names)
    )
    nested = table.rows.select(RESPONSE_ID, F.struct("*").alias("row"))
    widened = nested.join(extras, RESPONSE_ID).select("row.*", *new_columns)
    store.replace(entity, widened, dict.fromkeys(new_keys, "string"))
