"""Data quality reports for fetched ERP records: field changes, references and undeclared fields."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import json
from lakeferry.functions.columns import is_true
from lakeferry.operators.calls import deduplicate_responses, succeeded
from lakeferry.operators.documents import (
    FETCH_ORDER,
    RECORD_KEY,
    current_records,
    documents,
    text_at,
)
from lakeferry.operators.ordered import with_lag
from lakeferry.sinks.scratch import materialize

_MODIFIED_FIELD = "lastmodifieddate"


class ForeignKey(NamedTuple):
    """A field that references another record's id. Applies to all entities if `owners` is unset."""

    field: str
    target: str
    owners: tuple[str, ...] | None = None


FOREIGN_KEYS = (
    ForeignKey("entity", "customer", ("invoice", "creditmemo")),
    ForeignKey("customer", "customer", ("customerpayment",)),
    ForeignKey(
        "entity",
        "vendor",
        ("vendorbill", "purchaseorder", "vendorsubsidiaryrelationship"),
    ),
    ForeignKey("subsidiary", "subsidiary"),
    ForeignKey("parent", "subsidiary", ("subsidiary",)),
    ForeignKey("supervisor", "employee", ("employee",)),
)


def field_changes(responses: DataFrame) -> DataFrame:
    """Return the top-level fields that differ between consecutive fetches of a record.

    A change is `silent` if the last-modified date is unchanged, so incremental runs would miss it.
    """

    def classify_change(name: Column, old: Column, new: Column) -> Column:
        return (
            F.when((old == new) | (name == _MODIFIED_FIELD), None)
            .when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            # Unequal string values don't need canonicalizing.
            .when(
                old.startswith('"')
                | (json.canonical_tokens(old) != json.canonical_tokens(new)),
                "changed",
            )
        )

    before = F.col("previous.fields")
    after = F.col("fields")
    changes = F.map_filter(
        F.map_zip_with(before, after, classify_change), lambda _, kind: kind.isNotNull()
    )
    version = F.struct("response_id", "fields")
    return (
        with_lag(
            _extract_json_fields(responses),
            RECORD_KEY,
            FETCH_ORDER,
            version,
            "previous",
        )
        .select(
            "response_id",
            *RECORD_KEY,
            F.col("previous.response_id").alias("previous_response_id"),
            is_true(before[_MODIFIED_FIELD] == after[_MODIFIED_FIELD]).alias("silent"),
            F.explode(changes).alias("field", "change_kind"),
        )
        .select(
            "response_id",
            "field",
            *RECORD_KEY,
            "previous_response_id",
            "change_kind",
            "silent",
        )
    )


def _extract_json_fields(responses: DataFrame) -> DataFrame:
    """Deduplicate documents and extract `fields`, a map of lowercase key to non-null JSON text."""
    json_by_key = F.map_from_arrays(
        "doc.names", F.transform("doc.items", lambda item: F.to_json(item))
    )
    fields = F.map_filter(json_by_key, lambda _, text: text != "null").alias("fields")
    versions = documents(deduplicate_responses(responses.where(succeeded())))
    return materialize(versions.select(*RECORD_KEY, *FETCH_ORDER, fields))


def flatten_references(responses: DataFrame, entity_columns: DataFrame) -> DataFrame:
    """Return the target id, name and entity per current record and declared reference column."""
    link = F.col("link")
    href = json.string(
        json.member(F.get(json.elements(json.member(link, "links")), 0), "href")
    )
    fields_with_id = F.filter(
        _top_level_fields(), lambda field: json.member(field["items"], "id").isNotNull()
    )
    reference_columns = entity_columns.where(F.col("data_type").contains("refName"))
    return (
        current_records(responses, links=fields_with_id)
        .select(*RECORD_KEY, F.inline("links").alias("column_name", "link"))
        .join(reference_columns, ["entity", "column_name"], "left_semi")
        .select(
            *RECORD_KEY,
            "column_name",
            json.string_or_boolean(json.member(link, "id")).alias("ref_id"),
            json.string(json.member(link, "refName")).alias("ref_name"),
            F.try_element_at(F.split(href, "/"), F.lit(-2)).alias("target_entity"),
        )
        .where(F.isnotnull("ref_id"))
    )


def dangling_references(responses: DataFrame) -> DataFrame:
    """Return the foreign key targets that current records reference but were never delivered."""
    entity = F.col("entity")

    def build_reference(
        target_entity: Column, target_id: Column, linked_from: Column
    ) -> Column:
        return F.struct(
            target_entity.alias("target_entity"),
            target_id.alias("target_id"),
            linked_from.cast("string").alias("linked_from"),
        )

    def extract_reference(fk: ForeignKey) -> Column:
        has_fk = entity.isin(*fk.owners) if fk.owners else F.lit(True)
        return build_reference(
            F.lit(fk.target), F.when(has_fk, text_at(f"{fk.field}.id")), entity
        )

    # Each record also emits its own key, so a single aggregation replaces an anti-join.
    references = F.array(
        *map(extract_reference, FOREIGN_KEYS),
        build_reference(entity, F.col("record_id"), F.lit(None)),
    )
    return (
        current_records(responses, mentions=references)
        .select(F.inline("mentions"))
        .where(F.isnotnull("target_id"))
        .groupBy("target_entity", "target_id")
        .agg(
            F.count("linked_from").alias("reference_count"),
            F.sort_array(F.collect_set("linked_from")).alias("from_entities"),
            F.bool_or(F.isnull("linked_from")).alias("delivered"),
        )
        .where(~F.col("delivered"))
        .drop("delivered")
    )


def undeclared_fields(responses: DataFrame, entity_columns: DataFrame) -> DataFrame:
    """Return top-level fields that the service sends but delivery drops, with their JSON types."""
    fields = F.inline(_top_level_fields()).alias("column_name", "value")
    return (
        documents(responses)
        .select("response_id", "entity", "received_at", fields)
        .join(entity_columns, ["entity", "column_name"], "left_anti")
        .withColumn("value", json.kind(F.col("value")))
        # Deduplicate responses after the anti-join, when only undeclared fields remain.
        .distinct()
        .groupBy("entity", F.col("column_name").alias("field"))
        .agg(
            F.count("*").alias("documents"),
            F.sort_array(F.collect_set("value")).alias("kinds"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


def proposed_columns(responses: DataFrame, entity_columns: DataFrame) -> DataFrame:
    """Propose additions to `entity_columns` so that delivery keeps the undeclared fields.

    The inferred types fit every document seen so far: a field is boolean or double only if all its
    values are. Otherwise it falls back to string, which can store any value as JSON text.
    """
    json_types = F.array_remove("kinds", "null")
    data_type = (
        F.when(json_types == F.lit(["boolean"]), "boolean")
        .when(json_types == F.lit(["number"]), "double")
        .otherwise("string")
    )
    return undeclared_fields(responses, entity_columns).select(
        "entity", F.col("field").alias("column_name"), data_type.alias("data_type")
    )


def _top_level_fields() -> Column:
    """Return the top-level key-value pairs of `doc` as an array of structs."""
    return F.arrays_zip(
        F.col("doc.names").alias("names"), F.col("doc.items").alias("items")
    )
