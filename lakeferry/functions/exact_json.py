"""Parse a JSON body against a declared schema, inside a Spark task.

Spark's built-in parsers can't do this in one pass: they match keys case-sensitively, and they
round or reformat numbers that a string column must preserve verbatim.
"""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)


class RawNumber(str):
    """The original text of a JSON number."""


class TypeMismatchError(Exception):
    """Raised when a JSON value doesn't match its declared type."""


_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    RawNumber: "number",
}
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
# Serialization is recursive, so bodies nested deeper than this are treated as invalid.
_MAX_DEPTH = 400


def make_object_parser() -> Callable[[str | None], dict | None]:
    """Build a parser that returns a dict if the body is a single JSON object, otherwise None."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decode = json.JSONDecoder(
        parse_float=RawNumber, parse_int=RawNumber, parse_constant=reject_constant
    ).decode

    def parse(body: str | None) -> dict | None:
        try:
            value = decode(body or "")
        except (ValueError, RecursionError):
            return None
        may_exceed_depth = body.count("{") + body.count("[") > _MAX_DEPTH
        return (
            value
            if type(value) is dict
            and not (may_exceed_depth and _exceeds_max_depth(value))
            else None
        )

    return parse


def as_text(value: Any) -> str:
    """Return strings unescaped and other values as JSON, preserving numbers and keys verbatim."""
    text = value if type(value) is str else _to_json(value)
    # JSON can contain unpaired surrogates, which UTF-8 can't encode.
    return text if text.isascii() else text.encode(errors="replace").decode()


def make_record_reader(
    schema: StructType,
) -> Callable[[dict], tuple[dict, list[tuple]]]:
    """Build a reader that converts a document to `schema`, omitting and reporting type mismatches.

    Each mismatch is a tuple of column name, declared type and actual JSON type.
    """
    fields = {
        field.name.lower(): (field, _make_converter(field.dataType)) for field in schema
    }

    def read_record(document: dict) -> tuple[dict, list[tuple]]:
        record, mismatches = {}, []
        for key, value in document.items():
            if value is not None and (field_spec := fields.get(key.lower())):
                field, convert = field_spec
                try:
                    record[field.name] = convert(value)
                except TypeMismatchError:
                    mismatches.append(
                        (
                            field.name,
                            field.dataType.simpleString(),
                            _JSON_TYPE_NAMES[type(value)],
                        )
                    )
        return record, mismatches

    return read_record


def _make_converter(data_type: DataType) -> Callable[[Any], Any]:
    """Build a function that converts a non-null value or raises `TypeMismatchError`."""
    match data_type:
        case StringType():
            return as_text
        case BooleanType():
            return lambda value: _require_type(bool, value)
        case DoubleType() | FloatType():
            return lambda value: float(_require_type(RawNumber, value))
        case IntegralType():
            limit = 1 << _INTEGER_BITS[data_type.simpleString()] - 1
            return lambda value: _parse_integer(_require_type(RawNumber, value), limit)
        case ArrayType():
            convert = _make_converter(data_type.elementType)
            return lambda value: [
                v if v is None else convert(v) for v in _require_type(list, value)
            ]
        case StructType():
            fields = {
                f.name.lower(): (f.name, _make_converter(f.dataType)) for f in data_type
            }
            return lambda value: {
                field_spec[0]: field_spec[1](member)
                for key, member in _require_type(dict, value).items()
                if member is not None and (field_spec := fields.get(key.lower()))
            }
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def _require_type(expected_type: type, value: Any) -> Any:
    if type(value) is not expected_type:
        raise TypeMismatchError
    return value


def _parse_integer(number: RawNumber, limit: int) -> int:
    has_valid_length = len(number) <= len(str(-limit))
    if not (
        has_valid_length
        and number.lstrip("-").isdigit()
        and -limit <= int(number) < limit
    ):
        raise TypeMismatchError
    return int(number)


def _to_json(value: Any) -> str:
    if type(value) is dict:
        members = zip(map(_to_json, value), map(_to_json, value.values()))
        return "{" + ",".join(map(":".join, members)) + "}"
    if type(value) is list:
        return "[" + ",".join(map(_to_json, value)) + "]"
    return (
        str(value)
        if type(value) is RawNumber
        else json.dumps(value, ensure_ascii=False)
    )


def _exceeds_max_depth(document: dict) -> bool:
    nodes = [document]
    for _ in range(_MAX_DEPTH):
        children = (node.values() if type(node) is dict else node for node in nodes)
        nodes = [
            value
            for values in children
            for value in values
            if type(value) in (dict, list)
        ]
    return bool(nodes)
