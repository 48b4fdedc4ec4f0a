"""Tests comparing each deterministic query with its DuckDB reference SQL."""

from inspect import getmembers, isfunction
from pathlib import Path

import pytest
from lakeferry.queries import (
    changes,
    delivery,
    extraction,
    lake,
    monitoring,
    records,
    replication,
    upkeep,
    warehouse,
)
from lakeferry.queries.expected import expected_sql, has_expected_sql
from tests.support import assert_matches_sql

MODULES = (
    changes,
    delivery,
    extraction,
    lake,
    monitoring,
    records,
    replication,
    upkeep,
    warehouse,
)
QUERIES = {
    name: query
    for module in MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def read_documented_columns() -> dict[str, list[str]]:
    lines = (Path(__file__).parents[1] / "docs/queries.md").read_text().splitlines()
    rows = [line.strip("| ").split(" | ") for line in lines if line.startswith("| `")]
    return {name.strip("`"): columns.split(", ") for name, _, columns in rows}


@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(spark, tables, capsys, name):
    result = QUERIES[name](spark, tables)
    assert_matches_sql(result, tables, expected_sql(name))
    assert result.columns == read_documented_columns()[name]
    result.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name",
    """cdc_row_history cdc_column_changes cdc_apply_conflicts customer_ledger file_inventory
    schema_drift_timeline entity_field_changes""".split(),
)
def test_query_matches_reference_sql_with_sliced_keys(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), tables, expected_sql(name))


def test_every_query_is_documented():
    assert read_documented_columns().keys() == QUERIES.keys()


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    assert {name for name in QUERIES if not has_expected_sql(name)} == {
        "api_failure_model",
        "approx_column_profile",
        "error_envelopes",
        "extract_throttled_live",
        "replication_lag_quantiles",
        "rolling_changed_keys",
        "sign_requests",
        "throttle_schedule",
    }


@pytest.mark.parametrize(
    ("name", "pushed_filter", "unread_column"),
    [
        ("warehouse_scan", "EqualTo(op,D)", "notes"),
        ("cdc_state_as_of", "LessThanOrEqual(updated,2024-03-07T00:00)", "notes"),
        ("receivables_aging", "EqualTo(entity,invoice)", "url"),
        ("source_freshness", "EqualTo(outcome,loaded)", "error_text"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, tables, capsys, name, pushed_filter, unread_column
):
    QUERIES[name](spark, tables).explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    assert any(
        pushed_filter in line for line in lines if line.startswith("PushedFilters")
    )
    assert not any(
        f"{unread_column}:" in line for line in lines if line.startswith("ReadSchema")
    )
