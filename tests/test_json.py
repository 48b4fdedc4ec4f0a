"""Tests for strict JSON parsing. The malformed response bodies are synthetic test data."""

import random
from decimal import Decimal
from json import dumps, loads

import pytest
from pyspark.sql import functions as F

from lakeferry.functions import json
from lakeferry.operators.conversion import convert_responses
from tests.support import evaluate, create_df

VALID_OBJECTS = [
    "{}",
    ' \n{"a": [1, {"b": null}]}\t',
    '{"end": 1}',
    '{"end": {"end": "x"}}',
]
INVALID_OBJECTS = [
    None,
    "",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"a": 1}]',
    "<html></html>",
    '{"a": 1',
    '{"a": "cut',
    '{"a": [{"b": 1}',
    '{"a": 1} trailing',
    '{"a": 1}{"b": 2}',
    '{"a": 1},{"end": "0"}',
    '{"a": 1}]',
    '{"a": 1}]}',
    '{"a": 1}], "items": [{}, {"b": 2}',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": TRUE}',
    '{"a": 01}',
    '{"a": "raw\ttab"}',
    '{"a": "\\q"}',
]


def extract_field(path: str):
    return json.field(json.parse_document(F.col("value")), path)


def random_object(rng: random.Random, depth: int = 3) -> dict:
    """Generate a random object whose strings include JSON special characters."""

    def random_text():
        return "".join(rng.choices('aBÉ "\\:,{}[]\n', k=rng.randrange(5)))

    def random_value(depth):
        nested_factories = [
            lambda: random_object(rng, depth - 1),
            lambda: [random_value(depth - 1) for _ in range(rng.randrange(3))],
        ]
        scalar_factories = [random_text, lambda: rng.choice([None, True, -12, 1e-7])]
        return rng.choice(
            scalar_factories + nested_factories if depth else scalar_factories
        )()

    return {
        f"{random_text()}{i}{random_text()}": random_value(depth)
        for i in range(rng.randrange(4))
    }


def with_lower_keys(pairs) -> dict:
    return {key.lower(): value for key, value in pairs}


def collect_error_types(spark, bodies, column_types) -> list:
    rows = [(index, 200, body) for index, body in enumerate(bodies)]
    converted_df = convert_responses(
        create_df(spark, "place int, http_status int, body string", rows), column_types
    )
    return [
        row.error_type
        for row in sorted(converted_df.select("place", "error_type").collect())
    ]


@pytest.fixture(params=["is_object", "members", "convert"])
def accepts(spark, request):
    """Return a function that checks whether each body is a valid JSON object."""
    if request.param == "convert":
        return lambda bodies: [
            not error for error in collect_error_types(spark, bodies, {"a": "string"})
        ]
    body = F.col("value")
    is_valid = (
        json.is_object(body)
        if request.param == "is_object"
        else json.parse_object(body).isNotNull()
    )
    return lambda bodies: evaluate(spark, is_valid, "string", bodies)


def test_accepts_only_well_formed_objects(accepts):
    bodies = VALID_OBJECTS + INVALID_OBJECTS
    results = accepts(bodies)
    assert [
        body for body, is_valid in zip(bodies, results) if is_valid
    ] == VALID_OBJECTS


def test_validation_matches_standard_library_on_fuzzed_bodies(accepts):
    rng, bodies = random.Random(8), []
    for _ in range(20_000):
        body = dumps({rng.choice(["a", "end"]): random_object(rng), "z": 1})
        position = rng.randrange(len(body))
        inserted = rng.choice(["", *'x1 "\\:,{}[]\t'])
        bodies.append(body[:position] + inserted + body[position + rng.randrange(3) :])

    def is_object(body):
        try:
            return isinstance(loads(body), dict)
        except ValueError:
            return False

    results = accepts(bodies)
    assert not [
        body for body, is_valid in zip(bodies, results) if is_valid != is_object(body)
    ]


def test_key_lookup_is_case_insensitive_at_every_depth(spark):
    bodies = [
        '{"currency": {"refName": "Mixed Case"}}',
        '{"CURRENCY": {"REFNAME": "Mixed Case"}}',
        '{"\\u0043urrency": {"refname": "Mixed Case"}}',
        '{"currency": "{\\"refName\\": \\"inside a string\\"}"}',
        '{"currency": [{"refName": "inside an array"}]}',
        '{"refName": "at the top"}',
    ]
    actual = evaluate(
        spark, json.string(extract_field("currency.refName")), "string", bodies
    )
    assert actual == ["Mixed Case"] * 3 + [None] * 3


def test_types_are_never_coerced(spark):
    cases = {
        '"12"': ("string", "12", "12", None, None),
        "12": ("number", None, None, 12.0, 12),
        "12.0": ("number", None, None, 12.0, None),
        "1e2": ("number", None, None, 100.0, None),
        "true": ("boolean", None, "true", None, None),
        "null": ("null", None, None, None, None),
        "[12]": ("array", None, None, None, None),
        "{}": ("object", None, None, None, None),
    }
    parsers = (
        json.kind,
        json.string,
        json.string_or_boolean,
        json.number,
        json.integer,
    )
    parsed = F.struct(*(parse(extract_field("a")) for parse in parsers))
    actual = evaluate(spark, parsed, "string", [f'{{"a": {value}}}' for value in cases])
    assert dict(zip(cases, actual)) == cases


def test_amounts_round_to_cents_without_floating_point_error(spark):
    cases = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "0.004": "0.00",
        "1.005e0": "1.01",
        "3": "3.00",
    }
    bodies = [f'{{"a": {amount}}}' for amount in cases]
    actual = evaluate(
        spark, json.number(extract_field("a"), "decimal(38,2)"), "string", bodies
    )
    assert actual == [Decimal(amount) for amount in cases.values()]


def test_lowercases_all_keys_and_preserves_values(spark):
    bodies = [
        '{"Memo": "Say \\"Hi\\": {\\"Key\\": 1}", "Path": "C:\\\\", "Next": 1E3}',
        '{"List" \n: [{"A-B": ":Value"}, "Item:", ["É"]], "Größe": true, "": "Empty"}',
        '{"\\u0054otal": 1, "Quo\\"Te": "X", "[Odd]\\n": "Y"}',
        '{"Ends\\\\": " :Starts Like A Key", "After": [":A", ":B"], ":Colon": "\\\\\\":C"}',
        '{"Long": "' + "Abc\\n" * 20_000 + '"}',
    ]
    rng = random.Random(9)
    bodies += [
        dumps(random_object(rng), ensure_ascii=n % 2, indent=n % 3) for n in range(2000)
    ]
    lowercased = evaluate(spark, json.lowercase_keys(F.col("value")), "string", bodies)
    for body, result in zip(bodies, lowercased, strict=True):
        assert loads(result) == loads(body, object_pairs_hook=with_lower_keys)


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfitting"),
    [
        ("string", ["1", "true", "[1]", '{"x": 1}', '""'], []),
        ("double", ["1", "-1.5e3", "null"], ['"1"', '"NaN"', '""', "true", "[]"]),
        ("int", ["-2147483648"], ["2147483648", "3.0", '"3"']),
        ("boolean", ["false"], ['"true"', "0"]),
        (
            "array<struct<id:boolean>>",
            ["[]", '[null, {"x": 1}]'],
            ["{}", "[1]", '[{"id": "T"}]'],
        ),
        (
            "struct<links:array<string>>",
            ["{}", '{"links": [{}]}'],
            ["[]", '{"links": "none"}'],
        ),
    ],
)
def test_detects_type_mismatch_at_any_depth(spark, data_type, fitting, misfitting):
    values = fitting + misfitting
    bodies = [f'{{"a": {value}, "b": 1}}' for value in values]
    error_types = collect_error_types(spark, bodies, {"a": data_type, "b": "int"})
    assert error_types == [None] * len(fitting) + ["misfit"] * len(misfitting)


def test_conversion_handles_lone_surrogates_and_deep_nesting(spark):
    bodies = [
        '{"a": "\\ud800"}',
        *(f'{{"a": {"[" * n}{"]" * n}}}' for n in (300, 900, 99_000)),
    ]
    assert collect_error_types(spark, bodies, {"a": "string"}) == [
        None,
        None,
        "malformed",
        "malformed",
    ]
