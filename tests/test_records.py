"""Tests for ERP record versioning. The malformed response bodies are synthetic test data."""

from lakeferry.jobs.current import RecordTable
from lakeferry.reports.extraction import rate_limit_audit, refetch_backlog
from lakeferry.reports.records import field_changes
from tests.support import NOW, ago, assert_rows, create_df


def fetch(response_id, body, record_id="1", status=200, **overrides):
    return {
        "response_id": response_id,
        "run_id": 1,
        "entity": "invoice",
        "record_id": record_id,
        "requested_at": NOW,
        "received_at": NOW,
        "http_status": status,
        "body": body,
    } | overrides


def test_fields_are_compared_by_normalized_value(spark):
    cases = [
        ('{"a": 100}', '{ "A" : 1.0e2 }', None),
        ('{"a": -0.0}', '{"a": 0}', None),
        ('{"a": "é"}', '{"a": "\\u00e9"}', None),
        (
            '{"a": {"x": 1, "Y": [2.50], "z": null}}',
            '{"a": {"y": [2.5], "X": 1}}',
            None,
        ),
        ('{"a": null}', "{}", None),
        ('{"a": 9007199254740992}', '{"a": 9007199254740993}', "changed"),
        ('{"a": 1}', '{"a": "1"}', "changed"),
        ('{"a": {"x": "v"}}', '{"a": {"x": "V"}}', "changed"),
        ('{"a": [1, 2]}', '{"a": [2, 1]}', "changed"),
        ('{"a": [null]}', '{"a": []}', "changed"),
        ('{"a": null}', '{"a": ""}', "added"),
        ('{"a": false}', '{"a": null}', "removed"),
    ]
    responses = [
        fetch(2 * record_id + version, case[version], str(record_id))
        for record_id, case in enumerate(cases)
        for version in (0, 1)
    ]
    changes_df = field_changes(create_df(spark, "api_responses", responses * 2))
    expected = [
        (str(record_id), kind) for record_id, (_, _, kind) in enumerate(cases) if kind
    ]
    assert_rows(changes_df.select("record_id", "change_kind"), expected)


def test_change_is_silent_when_last_modified_date_is_unchanged(spark):
    responses = [
        fetch(1, '{"total": 1, "lastModifiedDate": "first"}'),
        fetch(2, '{"total": 9, "lastModi'),
        fetch(3, '{"total": 2, "lastModifiedDate": "first"}'),
        fetch(4, '{"total": 3, "lastModifiedDate": "second"}'),
    ]
    changes_df = field_changes(create_df(spark, "api_responses", responses))
    result = changes_df.select("response_id", "field", "previous_response_id", "silent")
    assert_rows(result, [(3, "total", 1, True), (4, "total", 3, False)])


def test_upsert_keeps_latest_requested_document_regardless_of_batch_order(
    spark, tmp_path
):
    latest = fetch(
        1, '{"lastModifiedDate": "2024-03-16T00:00:00Z"}', requested_at=ago(hours=1)
    )
    older = fetch(2, "{}", requested_at=ago(days=2), received_at=ago(days=1))
    table = RecordTable(spark, str(tmp_path))
    for batch in (
        [latest],
        [older, fetch(3, "[]"), fetch(4, "{}", status=500)],
        [older],
    ):
        table.upsert(create_df(spark, "api_responses", batch))
    stored_df = table.read().select(
        "response_id", "modified_at", "body", "first_received_at"
    )
    assert_rows(stored_df, [(1, NOW, latest["body"], ago(days=1))])


def test_refetch_backlog_is_based_on_latest_fetch(spark):
    responses = [
        fetch(1, None, "healed", status=None),
        fetch(2, "{}", "healed"),
        fetch(3, "{}", "stale", requested_at=ago(days=1)),
        fetch(4, '{"id": ', "stale"),
        fetch(5, "{}", "missing", status=404),
    ]
    backlog_df = refetch_backlog(create_df(spark, "api_responses", responses))
    expected = [("stale", "malformed", ago(days=1)), ("missing", "http", None)]
    assert_rows(backlog_df.select("record_id", "problem", "last_good_at"), expected)


def test_rate_limit_window_excludes_start_and_spans_midnight(spark):
    send_times = (
        [ago(seconds=2)] * 10
        + [ago(seconds=-3, microseconds=1)]
        + [ago(seconds=-3)] * 9
    )
    calls = [
        fetch(i, None, status=429, requested_at=ts) for i, ts in enumerate(send_times)
    ]
    audit_df = rate_limit_audit(create_df(spark, "api_responses", calls + calls[:3]))
    assert_rows(audit_df, [(1, 20, 11, 1, send_times[10], 20, 1)])
