"""Extraction from the REST service, replayed from recorded responses."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.clock import (
    MILLISECOND,
    SECOND,
    timestamp_ntz_lit,
    since_epoch,
)
from lakeferry.jobs.extraction import extract, fetch_with_retries, retry_summary
from lakeferry.operators import documents
from lakeferry.operators.calls import with_error_envelopes
from lakeferry.plans import requests as plans
from lakeferry.queries.inputs import FIRST_DAY, LAST_DAY, NOW, SERVICE_URL, QueryInputs
from lakeferry.reports import extraction as reports
from lakeferry.settings import RATE_LIMIT
from lakeferry.sources import oauth

RUN_DATE = date(2024, 3, 1)
CATCH_UP_FROM = datetime(2024, 2, 29)
# Placeholder credentials; not valid for any real service.
EXAMPLE_CREDENTIALS = oauth.Credentials("ck", "cs", "tk", "ts")


def extract_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all full loads; return each listed record's outcome and the call that determined it."""
    inputs = QueryInputs(spark, data_dir)
    service = inputs.service()
    extraction = extract(
        service, service.all_runs().where(plans.is_full_load()), inputs.scratch
    )
    return extraction.records.select(
        "run_id",
        "record_id",
        "entity",
        "url",
        "outcome",
        "response_id",
        F.when(F.col("outcome") != "missing", F.col("attempt")).alias("attempt"),
        "http_status",
        "body",
    )


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily incremental extractions and return each run's filter, counts and outcome."""
    inputs = QueryInputs(spark, data_dir)
    service = inputs.service()
    runs = service.all_runs().where(~plans.is_full_load())
    return extract(service, runs, inputs.scratch).summary()


def extract_throttled_live(
    spark: SparkSession,
    data_dir: str,
    credentials: oauth.Credentials = EXAMPLE_CREDENTIALS,
) -> DataFrame:
    """Run all extractions; return each request's scheduled time, worker, signature and response."""
    inputs = QueryInputs(spark, data_dir)
    service = inputs.service()
    extraction = extract(service, service.all_runs(), inputs.scratch)
    schedule = plans.schedule_requests(
        extraction.pages, extraction.calls, SERVICE_URL, workers=RATE_LIMIT
    )
    requests = schedule.withColumn(
        "send_at", timestamp_ntz_lit(NOW) + F.lit(MILLISECOND) * F.col("send_ms")
    )
    nonce = F.concat_ws("-", "run_id", "turn")
    timestamp = since_epoch(F.col("send_at"), SECOND)
    query_params = {"q": F.col("query_filter"), "offset": F.col("page_offset")}
    request_columns = (
        "run_id",
        "step",
        "url",
        "query_filter",
        "page_offset",
        "attempt",
    )
    signed = oauth.sign_requests(requests, credentials, nonce, timestamp, query_params)
    return signed.select(
        *request_columns, "worker", "send_at", "signature", "http_status", "body"
    )


def retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each run's URLs, retry failures up to five times, and summarize each retry round."""
    inputs = QueryInputs(spark, data_dir)
    first_attempts = inputs.read("api_responses").where(F.col("attempt") == 0)
    requests = first_attempts.select("run_id", "url").distinct()
    return retry_summary(
        fetch_with_retries(inputs.service(match_on=requests.columns), requests)
    )


def list_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan pagination from each run's probe request and validate it against the responses."""
    return plans.check_pages(QueryInputs(spark, data_dir).pages())


def list_record_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed record's URL in listing order, flagging duplicates within a run."""
    pages = plans.parse_pages(QueryInputs(spark, data_dir).read("api_pages"))
    return plans.record_urls(pages, SERVICE_URL)


def sign_requests(
    spark: SparkSession,
    data_dir: str,
    credentials: oauth.Credentials = EXAMPLE_CREDENTIALS,
) -> DataFrame:
    """Compute each record fetch's OAuth signature, using its ID as nonce and time as timestamp."""
    calls = QueryInputs(spark, data_dir).read("api_responses")
    requests = calls.select("response_id", "url", "requested_at").distinct()
    nonce = F.col("response_id")
    timestamp = since_epoch(F.col("requested_at"), SECOND)
    return oauth.sign_requests(requests, credentials, nonce, timestamp).drop(
        "requested_at"
    )


def throttle_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule requests so that each run stays within 10 requests per 5 seconds."""
    return plans.throttle_schedule(QueryInputs(spark, data_dir).read("api_responses"))


def error_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed call as a JSON error envelope that includes its URL."""
    calls = QueryInputs(spark, data_dir).read("api_responses")
    distinct_calls = calls.select(
        "response_id", "url", "http_status", "body"
    ).distinct()
    return with_error_envelopes(distinct_calls).drop("http_status", "body")


def incremental_window(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the record versions a run selects when its full-load flag is "0", "1" or "true"."""
    versions = documents.record_versions(QueryInputs(spark, data_dir).responses())
    return documents.incremental_window(versions, run_date, ("0", "1", "true"))


def modified_after(
    spark: SparkSession, data_dir: str, instant: datetime = CATCH_UP_FROM
) -> DataFrame:
    """Return the records modified after `instant`, for a catch-up extraction."""
    versions = documents.record_versions(QueryInputs(spark, data_dir).responses())
    return documents.modified_after(versions, instant)


def deleted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records deleted in the ERP, which are only detectable by comparing with a full listing."""
    return reports.deleted_records(QueryInputs(spark, data_dir).pages())


def extract_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an entity had no nightly extraction."""
    inputs = QueryInputs(spark, data_dir)
    entities = inputs.read("entity_columns").select("entity")
    return reports.coverage_gaps(inputs.pages(), entities, FIRST_DAY, LAST_DAY)


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each recorded run against the rate limit of 10 requests per 5 seconds."""
    return reports.rate_limit_audit(QueryInputs(spark, data_dir).read("api_responses"))


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose latest fetch returned no document and that no daily run would refetch."""
    return reports.refetch_backlog(QueryInputs(spark, data_dir).responses())
