"""Parse JSON response bodies into the nested schema declared for their entity.

Keys match case-insensitively, missing columns are null and undeclared keys are dropped. A `misfit`
error is a type mismatch: a value, at any depth, has the wrong JSON type for a non-string column.
String columns store other types as JSON text, preserving numeric precision and key case.
Each body is parsed once to produce both its error type and the typed row.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from lakeferry.functions import exact_json
from lakeferry.functions.columns import prevent_pushdown, quoted
from lakeferry.operators.calls import succeeded

_FAULTS_TYPE = (
    "array<struct<column_name: string, declared_type: string, found_kind: string>>"
)
_PARSE_BATCH_SIZE = 1000

# Entity name -> column name -> declared type.
Schemas = Mapping[str, Mapping[str, str]]


def entity_schemas(entity_columns: DataFrame) -> Schemas:
    """Collect entity schemas from a table of `entity`, `column_name` and `data_type`."""
    schemas = defaultdict(dict)
    for row in sorted(
        entity_columns.select("entity", "column_name", "data_type").collect()
    ):
        schemas[row.entity][row.column_name] = row.data_type
    return dict(schemas)


def columns_to_ddl(columns: Mapping[str, str]) -> str:
    """Format an entity's columns as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def convert_responses(responses: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a `record` parsed with the declared `columns`, plus its `faults` and `error_type`.

    Each fault gives the top-level `column_name`, `declared_type` and `found_kind` of a type
    mismatch; that column is null in the record. The error type is null for valid responses, and
    otherwise connection, http, malformed (not a JSON object) or misfit (type mismatch).
    """
    schema = StructType.fromDDL(columns_to_ddl(columns))
    result_type = (
        StructType().add("record", schema).add("faults", DataType.fromDDL(_FAULTS_TYPE))
    )
    reader = exact_json.make_record_reader(schema)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def parse_records(bodies: pa.Array) -> pa.Array:
        batches = (
            bodies[i : i + _PARSE_BATCH_SIZE]
            for i in range(0, len(bodies), _PARSE_BATCH_SIZE)
        )
        parsed = (
            [d if d is None else reader(d) for d in _parse_documents(batch)]
            for batch in batches
        )
        return pa.concat_arrays([pa.array(records, arrow_type) for records in parsed])

    converted_df = responses.select(
        "*", F.inline(F.array(parse_records(_successful_body())))
    )
    return converted_df.withColumn(
        "error_type", _error_type(F.array_size("faults") > 0)
    )


def classify_errors(responses: DataFrame, schemas: Schemas) -> DataFrame:
    """Add only the `error_type` of `convert_responses`, for all entities, declared or not."""
    structs = {
        name: StructType.fromDDL(columns_to_ddl(columns))
        for name, columns in schemas.items()
    }
    readers = {
        name: exact_json.make_record_reader(struct) for name, struct in structs.items()
    }

    def has_mismatch(document: dict | None, entity: str) -> bool | None:
        if document is None:
            return None
        return entity in readers and bool(readers[entity](document)[1])

    @F.arrow_udf("boolean")
    def check_types(bodies: pa.Array, entities: pa.Array) -> pa.Array:
        return pa.array(
            map(has_mismatch, _parse_documents(bodies), entities.to_pylist()),
            pa.bool_(),
        )

    df = responses.withColumn(
        "misfits", prevent_pushdown(check_types(_successful_body(), "entity"))
    )
    return df.withColumn("error_type", _error_type(F.col("misfits"))).drop("misfits")


def undeclared_field_map(body: Column, entity: Column, schemas: Schemas) -> Column:
    """Map each lowercased key not in the entity's schema to its value as a string."""
    declared = {name: set(map(str.lower, columns)) for name, columns in schemas.items()}

    def get_extras(document: dict | None, known: set[str]) -> dict[str, str | None]:
        fields = ((key.lower(), value) for key, value in (document or {}).items())
        return {
            key: value if value is None else exact_json.as_text(value)
            for key, value in fields
            if key not in known
        }

    @F.arrow_udf("map<string,string>")
    def extract_undeclared_fields(bodies: pa.Array, entities: pa.Array) -> pa.Array:
        known = (declared.get(name, set()) for name in entities.to_pylist())
        return pa.array(
            map(get_extras, _parse_documents(bodies), known),
            pa.map_(pa.string(), pa.string()),
        )

    return extract_undeclared_fields(body, entity)


def _parse_documents(bodies: pa.Array) -> Iterator[dict | None]:
    encoded = bodies.cast(pa.large_binary()).to_pylist()
    texts = (body and body.decode(errors="replace") for body in encoded)
    return map(exact_json.make_object_parser(), texts)


def _successful_body() -> Column:
    return F.when(succeeded(), F.col("body"))


def _error_type(has_mismatch: Column) -> Column:
    """Classify a response's error. `has_mismatch` is null if the body is not a JSON object."""
    return (
        F.when(F.isnull("http_status"), "connection")
        .when(~succeeded(), "http")
        .when(has_mismatch.isNull(), "malformed")
        .when(has_mismatch, "misfit")
    )
