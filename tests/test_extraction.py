"""Tests for extraction through the HTTP service, using an in-memory fake transport."""

import base64
import hashlib
import hmac
import json
import math
import re
from datetime import UTC, date, datetime, timedelta
from io import BytesIO
from itertools import groupby
from urllib.error import HTTPError
from urllib.parse import parse_qsl, quote, quote_plus, unquote, urlsplit
from urllib.request import Request

import pytest
from pyspark.sql import functions as F

from lakeferry.jobs.delivery import EntityStore
from lakeferry.jobs.extraction import extract_entity, fetch_with_retries, retry_summary
from lakeferry.jobs.nightly import run_nightly_ingestion
from lakeferry.plans.requests import after_filter, page_requests
from lakeferry.queries import extraction as queries
from lakeferry.queries.expected import expected_sql
from lakeferry.sources import http
from lakeferry.sources.oauth import Credentials
from lakeferry.sources.service import RecordedService
from tests.support import (
    NOW,
    assert_matches_sql,
    assert_rows,
    create_df,
    measured,
    stopped_at,
    write_parquet,
)

URL = "https://erp.example/record/v1"
RUN_DATE = date(2024, 3, 1)
# Dummy credentials for testing.
CREDENTIALS = Credentials(
    "key", "first-secret", "token", "second-secret", realm="account"
)


def make_service(
    spark, total, get_status=lambda _id, _attempt: 200, query=None, bad_offset=None
):
    """Build a fake service with IDs 0 to `total` - 1. List requests must match `query`."""

    def transport(request, row):
        url_parts = urlsplit(request.full_url)
        params = dict(parse_qsl(url_parts.query))
        if "record_id" in row:
            status = get_status(int(url_parts.path.rpartition("/")[2]), row["attempt"])
            if status is None:
                raise TimeoutError
            return status, "{}" if status == 200 else '{"title": "No"}'
        offset = int(params.get("offset", -1))
        if params.get("q") != query or offset == bad_offset:
            return 429, "{}"
        ids = range(total)[max(offset, 0) :][:1000]
        return 200, json.dumps(
            {"totalResults": total, "items": [{"id": str(n)} for n in ids]}
        )

    no_wait = timedelta(0)
    return http.HttpService(
        spark,
        URL,
        CREDENTIALS,
        workers=2,
        period=no_wait,
        retry_pause=no_wait,
        transport=transport,
    )


def get_summary(extraction):
    return (
        extraction.summary()
        .select("listed", "fetched", "unfetched", "outcome")
        .first()[:]
    )


def compute_signature(base_string: str) -> str:
    digest = hmac.new(
        b"first-secret&second-secret", base_string.encode(), hashlib.sha256
    ).digest()
    return base64.b64encode(digest).decode()


def test_retries_five_times_and_alerts_only_on_remaining_failures(spark, tmp_path):
    def get_status(record_id, attempt):
        return {1: 200 if attempt == 5 else 500, 2: 404, 3: None}.get(record_id, 200)

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    service = make_service(spark, 1001, get_status)
    alerts = []
    run = extract_entity(
        service, "invoice", RUN_DATE, "1", str(tmp_path), alert=alerts.append
    )

    assert get_summary(run) == (1001, 999, 2, "partial")
    attempt_counts_df = run.calls.groupBy("attempt").count()
    assert_rows(
        attempt_counts_df, [(0, 1001), *((attempt, 3) for attempt in range(1, 6))]
    )
    failed_urls = [(f"{URL}/invoice/2",), (f"{URL}/invoice/3",)]
    (alert_df,) = alerts
    assert_rows(alert_df.select("url"), failed_urls)
    assert_rows(read_output("given_up").select("url"), failed_urls)
    assert_rows(read_output("fetched").groupBy("http_status").count(), [(200, 999)])
    error_counts_df = read_output("errors").groupBy("record_id", "title").count()
    assert_rows(error_counts_df, [("1", "No", 5), ("2", "No", 6), ("3", None, 6)])


def test_retries_do_not_rescan_all_calls(spark, tmp_path):
    service = make_service(
        spark, 500, lambda record_id, _attempt: 200 if record_id % 50 else 500
    )
    with measured(spark) as metrics:
        run = extract_entity(
            service, "invoice", RUN_DATE, "1", str(tmp_path), retries=2
        )
        assert get_summary(run) == (500, 490, 10, "partial")
    assert 500 <= metrics.rows_read <= 8 * 500


@pytest.mark.parametrize("retries", [0, 2])
def test_duplicate_null_and_missing_responses_yield_one_row_per_record(
    spark, tmp_path, retries
):
    items = [{"id": record_id} for record_id in ("a", "a", None, "b", "c", "d")]
    listing = json.dumps({"totalResults": len(items), "items": items})
    pages = [
        (1, offset, "invoice", RUN_DATE, "1", NOW, 200, listing) for offset in (-1, 0)
    ]
    calls = [
        ("a", 0, 200),
        ("b", 0, None),
        ("b", 2, 200),
        ("c", 0, 500),
        (None, 0, 200),
    ]
    responses = [
        (response_id, 1, "invoice", record_id, "u", attempt, NOW, NOW, status, None)
        for response_id, (record_id, attempt, status) in enumerate(calls)
    ]
    recorded = create_df(spark, "api_pages", pages * 2), create_df(
        spark, "api_responses", responses * 2
    )
    service = RecordedService(*recorded, URL)
    run = extract_entity(
        service, "invoice", RUN_DATE, "1", str(tmp_path), retries=retries
    )

    retry_row = ("b", 2, "fetched") if retries else ("b", 1, "failed")
    expected = [
        ("a", 0, "fetched"),
        retry_row,
        ("c", 3, "failed"),
        ("d", None, "missing"),
    ]
    assert_rows(run.records.select("record_id", "response_id", "outcome"), expected)
    unfetched_df = spark.read.parquet(f"{tmp_path}/given_up").select("record_id")
    assert_rows(unfetched_df, [row[:1] for row in expected if row[2] != "fetched"])


def test_daily_run_sends_date_filter_and_is_idempotent(spark, tmp_path):
    window = 'lastModifiedDate ON_OR_AFTER "29/02/2024" AND lastModifiedDate BEFORE "01/03/2024"'
    service = make_service(spark, 2, query=window)
    output_dir = str(tmp_path)
    alerts = []
    for _ in range(2):
        run = extract_entity(
            service, "vendor", RUN_DATE, "true", output_dir, alert=alerts.append
        )
        assert get_summary(run) == (2, 2, 0, "complete")
    assert spark.read.parquet(f"{output_dir}/fetched").count() == 2
    assert not alerts


def test_interrupted_nightly_run_keeps_delivered_chunks_and_resumes(spark, tmp_path):
    service = make_service(spark, 19)
    output_dir = f"{tmp_path}/calls"
    service.chunk_size = 10
    store = EntityStore(spark, str(tmp_path), {"invoice": {"id": "string"}})

    def run_ingestion():
        return run_nightly_ingestion(
            service, store, output_dir, "resumed", RUN_DATE, "1"
        )

    with stopped_at(
        http.HttpService, "fetch", lambda *_: not store.read("invoice").isEmpty()
    ):
        run_ingestion()
    delivered_count = store.read("invoice").count()
    assert 0 < delivered_count < 19

    with stopped_at(
        EntityStore, "deliver", lambda _, calls: calls.count() == 19 - delivered_count
    ):
        run_ingestion()
    final_run = run_ingestion()
    assert final_run.calls.isEmpty() and get_summary(final_run) == (
        19,
        19,
        0,
        "complete",
    )
    assert spark.table("resumed.invoice").count() == 19


def test_oversized_listing_aborts_before_pagination(spark, tmp_path):
    run = extract_entity(
        make_service(spark, 2**31 + 1), "invoice", RUN_DATE, "1", str(tmp_path)
    )
    assert get_summary(run) == (0, 0, 0, "aborted") and run.pages.count() == 1
    with pytest.raises(Exception, match="too many records"):
        page_requests(run.pages).collect()


def test_all_requests_are_scheduled_within_rate_limit_and_signed(spark, tables):
    calls_df = queries.extract_throttled_live(spark, tables, CREDENTIALS)
    rows = calls_df.drop("body").orderBy("run_id", "send_at").collect()
    for _, run_rows in groupby(rows, lambda row: row.run_id):
        steps, send_times = zip(*((row.step, row.send_at) for row in run_rows))
        assert list(steps) == sorted(
            steps, key=["probe", "list", "fetch", "retry"].index
        )
        assert all(
            b - a >= timedelta(seconds=5) for a, b in zip(send_times, send_times[10:])
        )

    page = next(row for row in rows if row.page_offset == 0 and row.query_filter)
    epoch_seconds = int(page.send_at.replace(tzinfo=UTC).timestamp())
    query = {"q": page.query_filter, "offset": "0"}
    assert page.signature in CREDENTIALS.header(
        page.url, query, f"{page.run_id}-2", epoch_seconds
    )

    probes_df = spark.read.parquet(f"{tables}/api_pages.parquet").where(
        "page_offset = -1"
    )
    full_load_df = calls_df.join(
        probes_df.where("fullload = '1'"), "run_id", "left_semi"
    )
    fetched_df = full_load_df.where("http_status = 200").select(
        "run_id", "url", "attempt", "body"
    )
    from_clause = (
        f"FROM ({expected_sql('extract_full_load')}) WHERE outcome = 'fetched'"
    )
    assert_matches_sql(
        fetched_df, tables, f"SELECT run_id, url, attempt, body {from_clause}"
    )


def test_catch_up_run_handles_empty_result(spark, tmp_path):
    service = make_service(spark, 0, query='lastModifiedDate AFTER "05/02/2024"')
    date_filter = after_filter(F.lit(date(2024, 2, 5)))
    run = extract_entity(
        service, "vendor", RUN_DATE, None, str(tmp_path), query_filter=date_filter
    )
    assert get_summary(run) == (0, 0, 0, "empty")


@pytest.mark.parametrize("bad_offset", [-1, 1000], ids=["probe", "last page"])
def test_listing_failure_aborts_before_fetching(spark, tmp_path, bad_offset):
    service = make_service(spark, 1001, bad_offset=bad_offset)
    run = extract_entity(service, "invoice", RUN_DATE, "1", str(tmp_path))
    assert get_summary(run) == (0, 0, 0, "aborted")
    assert run.calls.isEmpty()


def test_retries_pause_and_do_not_alert_when_final_attempt_succeeds(spark, monkeypatch):
    responses = [
        {
            "response_id": attempt,
            "run_id": 1,
            "url": "u",
            "attempt": attempt,
            "http_status": status,
        }
        for attempt, status in ((0, 500), (5, 200))
    ]
    requests_df = create_df(spark, "run_id bigint, url string", [(1, "u")])
    recorded = create_df(spark, "api_pages", []), create_df(
        spark, "api_responses", responses
    )
    pauses, alerts = [], []
    monkeypatch.setattr("lakeferry.jobs.extraction.sleep", pauses.append)

    service = RecordedService(*recorded, URL, match_on=requests_df.columns)
    calls_df = fetch_with_retries(
        service, requests_df, pause=timedelta(seconds=5), alert=alerts.append
    )
    assert (pauses, alerts) == ([5.0] * 5, [])
    expected = [
        *((1, attempt, 1, 0, 1, []) for attempt in range(5)),
        (1, 5, 1, 1, 0, []),
    ]
    assert_rows(retry_summary(calls_df), expected)


def test_rate_limit_is_enforced_across_workers_in_real_time(spark):
    limit, period = 10, timedelta(seconds=0.5)
    service = http.HttpService(
        spark,
        URL,
        CREDENTIALS,
        3,
        limit,
        period,
        timedelta(0),
        lambda _request, _row: (503, ""),
    )
    requests_df = create_df(
        spark, "run_id int, url string", [(1, f"{URL}/x/{n}") for n in range(20)]
    )
    send_times = sorted(
        row.requested_at
        for row in fetch_with_retries(service, requests_df, 1).collect()
    )
    assert len(send_times) == 40
    assert all(
        later - earlier >= period
        for earlier, later in zip(send_times, send_times[limit:])
    )


def test_request_is_signed_with_query_params_at_send_time():
    urls, headers = [], []

    def transport(request, _row):
        urls.append(request.full_url)
        headers.append(
            dict(re.findall(r'(\w+)="(.*?)"', request.get_header("Authorization")))
        )
        return 200, ""

    client = http.RateLimitedClient(CREDENTIALS, 0, transport, http.Clock())
    row = {
        "_url": f"{URL}/invoice",
        "_query": [("q", 'a AFTER "1/2"'), ("offset", "0")],
    }
    sent_at, _ = client.call(row, previous=0)
    client.call(row, previous=0)

    first, second = headers
    params = (
        f"oauth_consumer_key=key&oauth_nonce={first['oauth_nonce']}"
        f"&oauth_signature_method=HMAC-SHA256&oauth_timestamp={int(sent_at)}&oauth_token=token"
        "&oauth_version=1.0&offset=0&q=a%20AFTER%20%221%2F2%22"
    )
    base_string = f"GET&{quote(row['_url'], safe='')}&{quote(params, safe='')}"
    assert unquote(first["oauth_signature"]) == compute_signature(base_string)
    assert first["realm"] == "account" and first["oauth_nonce"] != second["oauth_nonce"]
    assert urls[0] == f"{URL}/invoice?q=a%20AFTER%20%221%2F2%22&offset=0"


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(
            request.full_url, 429, "slow down", None, BytesIO(b'{"title": "Slow"}')
        )

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    assert http.over_network(Request(URL), {}) == (429, '{"title": "Slow"}')


def test_signatures_match_standard_library(spark, tmp_path, capsys):
    urls = [f"{URL}/invoice/1", "HTTPS://x/a b*~+%2F?q=é😀&z='(!)", ""]
    epoch_seconds = {NOW: 1710547200, datetime(1969, 12, 31, 23, 59, 59, 999999): -1}
    calls = dict(enumerate((url, ts) for url in urls for ts in epoch_seconds))
    rows = [
        {"response_id": n, "url": url, "requested_at": ts}
        for n, (url, ts) in calls.items()
    ]
    write_parquet(tmp_path / "api_responses.parquet", "api_responses", rows + rows[:1])

    def build_expected_row(nonce, url, ts):
        params = (
            f"oauth_consumer_key=key&oauth_nonce={nonce}&oauth_signature_method=HMAC-SHA256"
            f"&oauth_timestamp={epoch_seconds[ts]}&oauth_token=token&oauth_version=1.0"
        )
        base_string = f"GET&{quote_plus(url)}&{quote_plus(params)}"
        return (
            nonce,
            url,
            epoch_seconds[ts],
            base_string,
            quote_plus(compute_signature(base_string)),
        )

    result = queries.sign_requests(spark, str(tmp_path), CREDENTIALS)
    assert_rows(
        result, [build_expected_row(nonce, *call) for nonce, call in calls.items()]
    )
    result.explain(extended=True)
    assert "-secret" not in capsys.readouterr().out + repr(CREDENTIALS)


@pytest.mark.usefixtures("tiny_slices")
def test_schedule_respects_rate_limit_without_idle_periods(spark, tmp_path):
    run_sizes = {1: 1, 2: 10, 3: 11, 4: 205}
    requests = [
        (run_id, f"u{n}", size)
        for run_id, size in run_sizes.items()
        for n in range(size)
    ]
    rows = [{"run_id": run_id, "url": url} for run_id, url, _ in requests]
    write_parquet(tmp_path / "api_responses.parquet", "api_responses", rows + rows[::3])
    schedule = queries.throttle_schedule(spark, str(tmp_path)).collect()

    assert sorted(row[:3] for row in schedule) == sorted(requests)
    for run_id, size in run_sizes.items():
        send_times = sorted(row.send_ms for row in schedule if row.run_id == run_id)
        assert send_times[0] >= 0 and send_times[-1] < 5000 * math.ceil(size / 10)
        assert all(
            later - earlier >= 5000
            for earlier, later in zip(send_times, send_times[10:])
        )


def test_error_envelopes(spark, tmp_path):
    # The malformed response bodies are synthetic test data.
    details = [
        {"errorCode": "B"},
        {"errorCode": None},
        None,
        "text",
        {"errorCode": "A"},
    ]
    standard = {
        "title": "Slow",
        "status": 429,
        "url": "replaced",
        "o:errorDetails": details,
    }
    nonstandard = {
        "Title": "case",
        "title": 5,
        "status": "429",
        "URL": "kept",
        "o:errorDetails": {},
    }
    message = "url failed due connection issue"
    fallback = ({"msg": message}, message, None, None, [])
    cases = [
        (429, json.dumps(standard), (standard, None, "Slow", 429, ["B", "A"])),
        (500, json.dumps(nonstandard), (nonstandard, None, None, None, [])),
        (404, "{}", ({}, None, None, None, [])),
        (502, "<html></html>", fallback),
        (500, '{"title": "cut', fallback),
        (500, None, fallback),
        (None, json.dumps(standard), fallback),
    ]
    rows = [
        {"response_id": response_id, "url": 'a"b', "http_status": status, "body": body}
        for response_id, (status, body, _) in enumerate([*cases, (200, "{}", None)])
    ]
    write_parquet(tmp_path / "api_responses.parquet", "api_responses", rows + rows[:1])

    actual = sorted(queries.error_envelopes(spark, str(tmp_path)).collect())
    assert [(json.loads(row.envelope), *row[3:]) for row in actual] == [
        (envelope | {"url": 'a"b'}, *columns) for _, _, (envelope, *columns) in cases
    ]
