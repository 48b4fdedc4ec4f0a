"""Strict JSON parsing: no trailing content, case-insensitive keys, and no type coercion.

Spark's built-in JSON functions ignore text after the first value, match keys case-sensitively, and
coerce "12" to a number. These functions avoid that. JSON values are represented as variants.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import let

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_TYPE = "map<string,variant>"
# The uppercase letter prevents collisions with lowercased keys.
_CORRUPT_RECORD_FIELD = "_Fault"
# Matches a string (including a trailing `:null`), an unquoted literal or number, or a bracket.
_TOKEN_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?::null)?|[^",:\[\]{}]+|[\[\]{}]'
# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def is_object(body: Column) -> Column:
    """Check whether the entire body is a single JSON object."""
    return _parse_strict(body, "struct<end:string>").isNotNull()


def parse_object(body: Column) -> Column:
    """Parse a single JSON object into a map of its original keys to variants; null if invalid."""
    return _parse_strict(body, _OBJECT_TYPE)


def parse_document(body: Column) -> Column:
    """Parse a single JSON object into lowercased `names` and their `items`; null if invalid.

    Uses parallel arrays, because keys that differ only in case would fail the job in a map.
    """

    def to_key_value_arrays(parsed: Column) -> Column:
        names = F.transform(F.map_keys(parsed), F.lower).alias("names")
        return F.when(
            F.isnotnull(parsed), F.struct(names, F.map_values(parsed).alias("items"))
        )

    return let(parse_object(body), to_key_value_arrays)


def field(doc: Column, path: str) -> Column:
    """Return the value at a case-insensitive dotted path in a `parse_document` result."""
    key, *nested_keys = path.split(".")
    value = F.get(
        doc["items"], F.array_position(doc["names"], key.lower()).cast("int") - 1
    )
    return reduce(member, nested_keys, value)


def member(value: Column, key: str) -> Column:
    """Look up a key in a JSON object, ignoring case; null for any other type."""
    matching = F.map_filter(
        value.try_cast(_OBJECT_TYPE), lambda name, _: F.lower(name) == key.lower()
    )
    return F.get(F.map_values(matching), 0)


def elements(value: Column) -> Column:
    """Return the elements of a JSON array; null for any other type."""
    return value.try_cast("array<variant>")


def kind(value: Column) -> Column:
    """Return the JSON type of a value: array, boolean, null, number, object or string."""
    return let(
        F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)),
        lambda type_name: F.when(
            type_name.isin("array", "boolean", "object", "string"), type_name
        )
        .when(type_name != "void", "number")
        .otherwise("null"),
    )


def string(value: Column) -> Column:
    """Return a JSON string, unescaped; null for any other type."""
    return _cast_variant(value, "STRING", "string")


def string_or_boolean(value: Column) -> Column:
    """Cast a JSON string or boolean to a string; null for any other type."""
    return _cast_variant(value, "STRING|BOOLEAN", "string")


def number(value: Column, data_type: str = "double") -> Column:
    """Cast a JSON number; null for any other type. Decimals round half away from zero."""
    return _cast_variant(value, "BIGINT|DECIMAL|DOUBLE", data_type)


def integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast a JSON number with no fraction or exponent that fits `data_type`; otherwise null."""
    return _cast_variant(value, "BIGINT", data_type)


def lowercase_keys(text: Column) -> Column:
    """Lowercase the keys of valid JSON text at every depth, leaving values unchanged."""
    # Convert escaped backslashes and quotes to Unicode escapes, so every quote delimits a string.
    for escape, unicode_escape in ((r"\\", r"\u005c"), (r"\"", r"\u0022")):
        text = F.replace(text, F.lit(escape), F.lit(unicode_escape))

    def lowercase_trailing_key(segment: Column) -> Column:
        # After a segment's last quote comes a key, or unquoted text whose case doesn't matter.
        key = F.substring_index(segment, '"', -1)
        return F.concat(
            F.left(segment, F.length(segment) - F.length(key)), _lower_key(key)
        )

    return F.array_join(
        F.transform(F.split(text, r'"(?=\s*:)'), lowercase_trailing_key), '"'
    )


def as_string_literal(text: Column) -> Column:
    """Quote and escape text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def canonical_tokens(text: Column) -> Column:
    """Tokenize valid JSON text so that equal values produce equal tokens.

    Keys are lowercased and sorted, null members are dropped, and numbers within double precision
    are formatted as doubles.
    """
    # Variants serialize with sorted keys and no whitespace.
    compact_json = F.to_json(F.parse_json(lowercase_keys(text)))
    tokens = F.regexp_extract_all(compact_json, F.lit(_TOKEN_PATTERN), 0)

    def normalize_number(token: Column) -> Column:
        significant_digits = F.length(F.btrim(F.translate(token, "-.", ""), F.lit("0")))
        # Adding 0 turns -0.0 into 0.0.
        as_double = (token.try_cast("double") + 0).cast("string")
        fits_double = token.rlike(r"^-?\d") & (significant_digits <= _DOUBLE_DIGITS)
        return F.when(fits_double, as_double).otherwise(token)

    return F.transform(
        F.filter(tokens, lambda token: ~token.endswith(":null")), normalize_number
    )


def _parse_strict(body: Column, object_type: str) -> Column:
    """Parse a JSON body, returning null if it is malformed or has trailing content.

    The body is wrapped in an array between two sentinels derived from its hash. They are the first
    and third elements only if the body is exactly one value. The array is nested in a struct,
    because Spark continues after some errors and reports them only in a corrupt record field.
    """
    digest = F.xxhash64(body).cast("string")
    sentinel = F.concat(F.lit('{"end":"'), digest, F.lit('"}'))
    items_json = F.concat(sentinel, F.lit(","), body, F.lit(","), sentinel)
    wrapped_json = F.concat(F.lit('{"items":['), items_json, F.lit("]}"))

    def validate_and_unwrap(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["items"], index) for index in range(3))
        first_matches, last_matches = (
            item["end"].cast("string") == digest for item in (first, last)
        )
        return F.when(
            F.isnull(parsed[_CORRUPT_RECORD_FIELD]) & first_matches & last_matches,
            value,
        )

    return let(
        _parse_with_error_field(wrapped_json, f"items array<{object_type}>"),
        validate_and_unwrap,
    )


def _parse_with_error_field(text: Column, schema: str) -> Column:
    """Parse JSON text into a struct with an extra corrupt record field that is null on success."""
    options = _STRICT_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD}
    return F.from_json(text, f"{schema}, {_CORRUPT_RECORD_FIELD} string", options)


def _lower_key(raw_key: Column) -> Column:
    """Lowercase an unquoted key, decoding escapes first as they may encode uppercase letters."""
    key = F.get(F.json_object_keys(F.format_string('{"%s":0}', raw_key)), 0)
    escaped_key = F.regexp_replace(as_string_literal(F.lower(key)), '^"|"$', "")
    return F.when(raw_key.contains("\\"), escaped_key).otherwise(F.lower(raw_key))


def _cast_variant(value: Column, variant_types: str, data_type: str) -> Column:
    def convert(variant: Column) -> Column:
        has_expected_type = F.schema_of_variant(variant).rlike(f"^({variant_types})")
        return F.when(has_expected_type, variant.try_cast(data_type))

    return let(value, convert)
