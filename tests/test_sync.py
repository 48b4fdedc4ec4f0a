"""Tests for ingesting Parquet files into raw tables under source schema drift."""

from datetime import timedelta

import pytest
from lakeferry.plans.lake import data_files
from lakeferry.reports.loads import freshness, load_audit
from lakeferry.sinks.table import Table
from lakeferry.streaming.ingest import watch_lake
from tests.lake_files import write_lake_file
from tests.support import NOW, assert_rows

SNAPSHOT_SCHEMA = "id int, name string"
CHANGES_SCHEMA = f"Op string, {SNAPSHOT_SCHEMA}"


def test_running_stream_ingests_new_files(tmp_path, lake, warehouse):
    write_lake_file(lake, "users/1", SNAPSHOT_SCHEMA, [(1, "x")])
    stream = watch_lake(
        lake, warehouse, str(tmp_path / "checkpoint"), every=timedelta(seconds=0.2)
    )
    try:
        stream.processAllAvailable()
        write_lake_file(lake, "orders/1", SNAPSHOT_SCHEMA, [(1, "x")])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert warehouse.table_names() == ["ORDERS", "USERS"]


def test_reads_files_with_different_schemas_as_lake_rows(lake):
    write_lake_file(
        lake, "users/1", "updated timestamp_ntz, id int, name string", [(NOW, 1, "Ann")]
    )
    write_lake_file(lake, "codes/1", "Op string, id string", [("I", "a"), ("D", "a")])
    result_df = lake.rows().join(data_files(lake.listing()), ["file_id", "folder"])
    expected = [
        ("users", 1, None, NOW, "1", [("name", "Ann")]),
        ("codes", 1, "I", None, "a", []),
        ("codes", 2, "D", None, "a", []),
    ]
    assert_rows(
        result_df.select("folder", "row_no", "op", "updated", "id", "cells"), expected
    )
