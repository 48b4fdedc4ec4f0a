"""Tests for delivering JSON responses to entity tables. The malformed bodies are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import cycle
from queue import Queue
from threading import Event
from unittest.mock import patch

import pytest

from lakeferry.jobs.catalog import recrawl
from lakeferry.jobs.delivery import EntityStore
from lakeferry.jobs.widening import widen_entities
from lakeferry.operators.conversion import entity_schemas
from lakeferry.parallel import Outcomes
from lakeferry.reports.records import proposed_columns
from lakeferry.sinks.files import FileSystem
from lakeferry.sinks.partitioned import HOURLY_PARTITIONS
from lakeferry.sinks.scratch import materialize
from lakeferry.streaming.delivery import deliver_stream
from tests.support import (
    assert_rows,
    get_compression_codecs,
    create_df,
    measured,
    stopped_at,
    write_parquet,
)

SCHEMAS = {
    "invoice": {
        "memo": "string",
        "total": "double",
        "lines": "int",
        "currency": "struct<links:array<string>,refName:string>",
        "o:errordetails": "array<struct<errorCode:string>>",
    },
    "vendor": {"total": "boolean"},
}
MULTI_ENTITY_SCHEMAS = {
    name: {"total": "int"} for name in ("a", "b", "c", "d", "e", "f/g")
}
# This local time doesn't exist in New York because it falls in the DST gap.
RECEIVED_AT = datetime(2024, 3, 10, 2, 30)


def make_response(
    response_id, body, status=200, entity="invoice", received_at=RECEIVED_AT
):
    return {
        "response_id": response_id,
        "entity": entity,
        "record_id": "1",
        "url": f"u{response_id}",
        "received_at": received_at,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


RESPONSES = [
    make_response(
        1,
        {"MEMO": " Keep\nMe ", "Total": 2, "currency": {"REFNAME": "GBP", "links": []}},
    ),
    make_response(
        2, {"memo": [1, True], "undeclared": 1, "o:errorDetails": [{"errorCode": "X"}]}
    ),
    make_response(
        3, {"memo": "Rest", "total": "12", "lines": 3.0, "currency": {"links": {}}}
    ),
    make_response(4, '{"memo": "cut'),
    make_response(5, {"title": "Slow"}, status=429),
    make_response(
        6, None, status=None, received_at=datetime(2024, 3, 9, 23, 59, 59, 999999)
    ),
    make_response(
        7, {"total": True}, entity="vendor", received_at=datetime(2024, 3, 5)
    ),
]
EXPECTED_INVOICES = [
    (" Keep\nMe ", 2.0, None, ([], "GBP"), None, 1, "2024", "03", "10"),
    ("[1,true]", None, None, None, [("X",)], 2, "2024", "03", "10"),
]
EXPECTED_ERROR_FOLDERS = {
    3: "errors/invoice/year=2024/month=03/day=10/misfit/",
    4: "errors/invoice/year=2024/month=03/day=10/malformed/",
    5: "errors/invoice/year=2024/month=03/day=10/http/",
    6: "errors/invoice/year=2024/month=03/day=09/connection/",
}


@pytest.fixture
def store(spark, tmp_path):
    return EntityStore(spark, str(tmp_path), SCHEMAS)


def deliver(store, responses, entity=None):
    store.deliver(create_df(store.spark, "api_responses", responses), entity).or_raise()


def make_mixed_responses(spark, count, body):
    """Materialize responses as one file, cycling through the entities in `MULTI_ENTITY_SCHEMAS`.

    Every seventh response is an HTTP 500.
    """
    statuses = cycle([500, *[200] * 6])
    entities = cycle(MULTI_ENTITY_SCHEMAS)
    rows = [
        make_response(response_id, body, next(statuses), next(entities))
        for response_id in range(count)
    ]
    return materialize(create_df(spark, "api_responses", rows).coalesce(1))


def assert_all_delivered(store):
    assert_rows(store.read("invoice"), EXPECTED_INVOICES)
    assert_rows(store.read("vendor"), [(True, 7, "2024", "03", "05")])
    expected = [
        (
            response_id,
            EXPECTED_ERROR_FOLDERS[response_id],
            RESPONSES[response_id - 1]["body"],
        )
        for response_id in EXPECTED_ERROR_FOLDERS
    ]
    assert_rows(store.read_errors().select("response_id", "folder", "body"), expected)


def test_routes_each_response_to_table_or_error_folder_exactly_once(
    spark, tmp_path, store
):
    deliver(store, RESPONSES[::2] * 2)
    deliver(store, [*RESPONSES, make_response(8, {}, entity="undeclared")])
    assert_all_delivered(store)
    for response_id, folder in EXPECTED_ERROR_FOLDERS.items():
        assert_rows(
            spark.read.parquet(f"{tmp_path}/{folder}").select("response_id"),
            [(response_id,)],
        )
    assert get_compression_codecs(
        tmp_path / "output/vendor/year=2024/month=03/day=05"
    ) == {"SNAPPY"}


def test_delivery_avoids_full_scan_per_entity(spark, tmp_path):
    store = EntityStore(spark, str(tmp_path), MULTI_ENTITY_SCHEMAS)
    responses = make_mixed_responses(spark, 84, {})
    with measured(spark) as metrics:
        store.deliver(responses).or_raise()
    assert 84 <= metrics.rows_read <= 7 * 84
    assert [store.read(entity).count() for entity in MULTI_ENTITY_SCHEMAS] == [12] * 6
    assert store.read_errors().count() == 12


def test_edge_case_responses_and_entity_failure_do_not_affect_other_deliveries(
    spark, tmp_path
):
    store = EntityStore(
        spark, str(tmp_path), MULTI_ENTITY_SCHEMAS | {"broken": {"total": "date"}}
    )
    responses = [
        make_response(1, {"total": 1}, entity="a"),
        make_response(None, {"total": 2}, entity="a"),
        make_response(3, {"total": 3}, entity="f/g", received_at=None),
        make_response(4, None, entity="b"),
        make_response(5, "", entity="b"),
        make_response(6, {}, entity=None),
        make_response(7, {}, entity="broken"),
    ]
    assert store.deliver(create_df(spark, "api_responses", [])) == Outcomes()
    results = store.deliver(create_df(spark, "api_responses", responses * 2))

    assert (list(results.succeeded), list(results.failed)) == (
        ["a", "b", "f/g"],
        ["broken"],
    )
    assert_rows(store.read("a").select("total", "response_id"), [(1, 1), (2, None)])
    assert_rows(store.read("f/g"), [(3, 3, None, None, None)])
    assert not (tmp_path / "output/b").exists()
    errors = store.read_errors().select("response_id", "error_type", "body")
    assert_rows(errors, [(4, "malformed", None), (5, "malformed", "")])


@pytest.mark.usefixtures("zone_with_summer_time")
def test_hourly_partitions(spark, tmp_path):
    store = EntityStore(spark, str(tmp_path), SCHEMAS, HOURLY_PARTITIONS)
    deliver(store, RESPONSES, "invoice")
    assert_rows(store.read("invoice"), [(*row, "02") for row in EXPECTED_INVOICES])
    assert store.read("vendor").isEmpty()
    assert (
        tmp_path / "errors/invoice/year=2024/month=03/day=09/hour=23/connection"
    ).is_dir()


def test_repair_nulls_mismatched_fields_and_is_idempotent(store):
    deliver(store, RESPONSES, "invoice")
    mismatches = [
        (3, "total", "string"),
        (3, "lines", "number"),
        (3, "currency", "object"),
    ]
    for _ in range(2):
        assert_rows(
            store.repair().select("response_id", "column_name", "found_kind"),
            mismatches,
        )
    repaired = ("Rest", None, None, None, None, 3, "2024", "03", "10")
    assert_rows(store.read("invoice"), [*EXPECTED_INVOICES, repaired])


def test_stream_restart_after_partial_write_creates_no_duplicates(tmp_path, store):
    landing_dir = tmp_path / "arrivals"
    checkpoint = str(tmp_path / "checkpoint")
    write_parquet(
        landing_dir / "run_date=2024-03-10/1.parquet", "api_responses", RESPONSES[:5]
    )
    with stopped_at(
        FileSystem, "move", lambda _, _source, target: target.endswith("/http")
    ):
        deliver_stream(str(landing_dir), store, checkpoint)
    write_parquet(
        landing_dir / "run_date=2024-03-11/2.parquet", "api_responses", RESPONSES[1:]
    )
    deliver_stream(str(landing_dir), store, checkpoint)
    assert_all_delivered(store)


@pytest.mark.parametrize(
    "buffer",
    [(1, timedelta(hours=1)), (2**40, timedelta(seconds=1))],
    ids=["full buffer", "interval"],
)
def test_continuous_stream_flushes_on_buffer_size_or_interval(tmp_path, store, buffer):
    landing_dir = tmp_path / "arrivals"
    stop_event = Event()
    flushed_counts = Queue()

    def write_response(response_id):
        write_parquet(
            landing_dir / "_draft", "api_responses", [make_response(response_id, {})]
        )
        (landing_dir / "_draft").rename(landing_dir / f"{response_id}.parquet")

    def count_rows(batch_df, _entity):
        flushed_counts.put(batch_df.count())
        return Outcomes()

    for response_id in range(3):
        write_response(response_id)
    with patch.object(store, "deliver", count_rows), ThreadPoolExecutor(1) as pool:
        args = (
            str(landing_dir),
            store,
            str(tmp_path / "checkpoint"),
            "invoice",
            stop_event,
            *buffer,
        )
        future = pool.submit(deliver_stream, *args)
        try:
            assert flushed_counts.get(timeout=120) == 3
            write_response(3)
            assert flushed_counts.get(timeout=120) == 1
        finally:
            stop_event.set()
        future.result()


def test_string_columns_preserve_numeric_precision_and_key_case(store):
    values = [
        "12345678901234567.89",
        "1.50E+400",
        "9" * 60,
        '{"refName":"X","A":[0.10,null]}',
    ]
    deliver(
        store,
        [make_response(n, f'{{"Memo": {value}}}') for n, value in enumerate(values)],
    )
    assert_rows(store.read("invoice").select("response_id", "memo"), enumerate(values))


def test_widening_backfills_rows_once_and_persists_schema(spark, tmp_path, store):
    past_responses = [
        make_response(
            1, '{"total": true, "Day": 1.50, "note": {"Ok": 1}}', entity="vendor"
        )
    ]
    past_responses.append(
        make_response(
            2, {"Gone": None}, entity="vendor", received_at=datetime(2024, 3, 5)
        )
    )
    deliver(store, past_responses)

    def widen(responses):
        return widen_entities(
            store, create_df(spark, "api_responses", responses), "widened"
        )

    assert list(widen(past_responses[:1]).failed) == ["vendor"]
    with stopped_at(
        FileSystem, "move", lambda _, source, _target: "_verified" in source
    ):
        widen(past_responses * 2).or_raise()
    assert widen(past_responses).or_raise() == {"invoice": [], "vendor": []}

    reopened_store = EntityStore(spark, str(tmp_path), SCHEMAS)
    deliver(
        reopened_store,
        [*past_responses, make_response(3, {"NOTE": "new"}, entity="vendor")],
    )
    vendors = reopened_store.read("vendor").select(
        "response_id", "total", "day_", "gone", "note", "day"
    )
    first_row = (1, True, "1.50", None, '{"Ok":1}', "10")
    second_row = (2, None, None, None, None, "05")
    assert_rows(vendors, [first_row, second_row, (3, None, None, None, "new", "10")])
    assert "note" in spark.table("widened.vendor").columns


def test_widening_avoids_full_scan_per_entity(spark, tmp_path):
    store = EntityStore(spark, str(tmp_path), MULTI_ENTITY_SCHEMAS)
    responses = make_mixed_responses(spark, 84, {"Note": "x"})
    store.deliver(responses).or_raise()
    with measured(spark) as metrics:
        added_columns = widen_entities(store, responses, "widened_at_once").or_raise()
    assert added_columns == dict.fromkeys(MULTI_ENTITY_SCHEMAS, ["note"])
    assert 84 <= metrics.rows_read <= 7 * 84


def test_widening_uses_only_responses_delivered_to_the_table(spark, tmp_path, store):
    delivered = [
        make_response(1, {"memo": "declared here"}),
        make_response(None, {"without_id": 1}),
        make_response(2, {"total": "misfit", "of_misfit": 1}),
        make_response(3, {"of_failure": 1}, status=500),
        make_response(4, None),
        make_response(5, {"of_nobody": 1}, entity=None),
        make_response(1, {"Memo": "but not here"}, entity="vendor"),
        make_response(2, {}, entity="vendor"),
    ]
    deliver(store, delivered)
    responses = create_df(
        spark, "api_responses", [*delivered, make_response(6, {"pending": 1})] * 2
    )
    added_columns = widen_entities(store, responses, "widened_apart").or_raise()
    assert added_columns == {"invoice": [], "vendor": ["memo"]}
    memos = store.read("vendor").select("response_id", "memo")
    assert_rows(memos, [(1, "but not here"), (2, None)])


@pytest.mark.parametrize("schemas", [{}, SCHEMAS], ids=["no entities", "no rows"])
def test_widening_empty_store_adds_no_columns(spark, tmp_path, schemas):
    store = EntityStore(spark, str(tmp_path), schemas)
    results = widen_entities(
        store, create_df(spark, "api_responses", RESPONSES), "widened_empty"
    )
    assert results.or_raise() == dict.fromkeys(schemas, [])


def test_recrawl_discovers_new_columns_and_partitions_without_deleting_files(
    spark, tmp_path, store
):
    deliver(store, RESPONSES, "vendor")
    recrawl(spark, store.output, "crawled").or_raise()
    stale_file = tmp_path / "stale/1.parquet"
    write_parquet(stale_file, "id int", [(1,)])
    spark.catalog.createTable("crawled.stale", str(stale_file.parent))

    widened_store = EntityStore(
        spark, str(tmp_path), {"vendor": {"total": "boolean", "name": "string"}}
    )
    deliver(widened_store, [make_response(8, {"name": "New"}, entity="vendor")])
    recrawl(spark, store.output, "crawled").or_raise()

    assert [table.name for table in spark.catalog.listTables("crawled")] == ["vendor"]
    assert stale_file.exists()
    vendors = spark.table("crawled.vendor").select("total", "name", "day")
    assert_rows(vendors, [(True, None, "05"), (None, "New", "10")])


def test_proposed_columns_capture_undeclared_fields_without_type_mismatch(
    spark, tmp_path
):
    bodies = [
        {"Risk": 1, "Seen": True, "Route": 5},
        {"risk": 2.5, "seen": None, "route": [1]},
    ]
    responses = [
        make_response(response_id, body) for response_id, body in enumerate(bodies)
    ]
    declared = create_df(spark, "entity_columns", [("invoice", "memo", "string")])
    proposed = proposed_columns(create_df(spark, "api_responses", responses), declared)

    store = EntityStore(spark, str(tmp_path), entity_schemas(declared.union(proposed)))
    deliver(store, responses)
    invoices = store.read("invoice").select("risk", "seen", "route")
    assert_rows(invoices, [(1.0, True, "5"), (2.5, None, "[1]")])
