"""Extract records from the REST service: list their IDs, fetch each record and retry failures.

Records are fetched in chunks, and each chunk is committed before the next starts. An executor
failure or job restart therefore repeats at most one chunk, and delivery can interleave with fetching.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from time import sleep
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.calls import succeeded, with_error_envelopes
from lakeferry.operators.frames import empty_frame, union_all
from lakeferry.operators.grouped import latest_per_key
from lakeferry.parallel import parallel_map
from lakeferry.plans import requests as plan
from lakeferry.schemas import SCHEMAS
from lakeferry.settings import MAX_RETRIES
from lakeferry.sinks.partitioned import PartitionedOutput
from lakeferry.sinks.scratch import iter_chunks, materialize
from lakeferry.sources.service import Service

log = logging.getLogger(__name__)

_LISTING_KEY = ["run_id", "record_id"]
_CALLS_SCHEMA = f"{SCHEMAS['api_responses']}, run_date date"

# Receives the final call for each URL that exhausted its retries.
AlertCallback = Callable[[DataFrame], None]


def log_given_up(calls: DataFrame) -> None:
    """Log a warning for URLs that exhausted their retries. This is the default alert callback."""
    count, example_url = calls.agg(F.count("*"), F.min("url")).first()
    log.warning("%d URLs still fail after all retries, such as %s", count, example_url)


@dataclass(frozen=True)
class ExtractionResult:
    """Runs with their `complete` flag, all list and record calls, and each record's final result."""

    runs: DataFrame
    pages: DataFrame
    calls: DataFrame
    records: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per run with its listed, fetched and unfetched counts and its `outcome`."""
        counts = self.records.groupBy("run_id").agg(
            F.count("*").alias("listed"),
            F.count_if(succeeded()).alias("fetched"),
            F.count_if(~succeeded()).alias("unfetched"),
        )
        count_cols = counts.columns[1:]
        outcome = (
            F.when(~F.col("complete"), "aborted")
            .when(F.col("listed") == 0, "empty")
            .when(F.col("unfetched") > 0, "partial")
            .otherwise("complete")
        )
        return (
            self.runs.join(counts, "run_id", "left")
            .fillna(0, count_cols)
            .withColumn("outcome", outcome)
            .select(
                "run_id", "entity", "run_date", "query_filter", *count_cols, "outcome"
            )
        )


def extract_entity(
    service: Service,
    entity: str,
    run_date: date,
    fullload: str | None,
    output: str,
    query_filter: Column | None = None,
    **options,
) -> ExtractionResult:
    """Extract an entity: all records if `fullload` is "1", otherwise those modified the previous day.

    `query_filter` overrides the default incremental filter, for example with `after_filter`,
    and creates a separate run. `options` are forwarded to `extract`.
    """
    runs = service.runs(entity, run_date, fullload, query_filter)
    return extract(service, runs, output, **options)


def extract(
    service: Service,
    runs: DataFrame,
    output: str,
    retries: int = MAX_RETRIES,
    alert: AlertCallback = log_given_up,
    pass_on: Callable[[DataFrame], None] | None = None,
) -> ExtractionResult:
    """Execute a batch of extraction runs. A run whose listing fails fetches no records.

    Under `output`, `fetched` holds successful responses, `errors` holds failed calls with their error
    envelopes, and `given_up` holds URLs that exhausted their retries. A rerun fetches only records
    that it hasn't stored yet. The `pass_on` callback receives calls that got a response as soon as
    they are committed, and previously committed calls are replayed to it after a restart.
    """
    probes = _fetch_list_pages(service, plan.probe_requests(runs))
    within_limit = probes.where(F.col("total") <= plan.MAX_TOTAL)
    pages = probes.unionByName(
        _fetch_list_pages(service, plan.page_requests(within_limit).drop("total"))
    )
    states = materialize(plan.run_states(pages))
    listed = (
        plan.listed_records(pages, states)
        .select(*_LISTING_KEY, "entity", "run_date")
        .distinct()
    )

    call_log = _CallLog(runs.sparkSession, output, pass_on)
    already_fetched = call_log.resume(states)
    requests = listed.join(already_fetched, _LISTING_KEY, "left_anti")
    requests = materialize(
        requests.withColumn("url", plan.record_url(service.base_url))
    )

    def retry_chunk(chunk: DataFrame) -> DataFrame:
        # Materialize the union, or Spark would join each attempt's calls to all stored keys.
        return materialize(
            fetch_with_retries(service, chunk, retries, alert=None, first_attempt=1)
        )

    initial = call_log.commit_chunks(
        requests, service, partial(_fetch_records, service, attempt=0)
    )
    to_retry = initial.failed.where(F.lit(retries > 0)).select(*requests.columns)
    retried = call_log.commit_chunks(to_retry, service, retry_chunk)
    calls = initial.calls.unionByName(retried.calls)
    failed = initial.failed.unionByName(retried.failed)

    exhausted_calls = materialize(
        (retried if retries else initial).failed.where(F.col("attempt") == retries)
    )
    if not exhausted_calls.isEmpty():
        call_log.give_up(exhausted_calls.select(*requests.columns))
        alert(exhausted_calls)

    has_response = F.isnotnull("response_id")
    unresolved_failures = failed.join(
        exhausted_calls.select(*_LISTING_KEY), _LISTING_KEY, "left_semi"
    )
    last_failures = latest_per_key(
        unresolved_failures, _LISTING_KEY, [has_response, "attempt"]
    )
    records = union_all([already_fetched, calls.where(succeeded()), last_failures])
    outcome = (
        F.when(succeeded(), "fetched").when(has_response, "failed").otherwise("missing")
    )
    return ExtractionResult(
        states, pages, calls, records.withColumn("outcome", outcome)
    )


def fetch_with_retries(
    service: Service,
    requests: DataFrame,
    retries: int = MAX_RETRIES,
    pause: timedelta | None = None,
    alert: AlertCallback | None = log_given_up,
    first_attempt: int = 0,
) -> DataFrame:
    """Send all requests, then retry the failed ones up to attempt number `retries`.

    Returns one row per request and `attempt`. `pause` defaults to the service's retry delay.
    """
    pause = service.retry_pause if pause is None else pause
    attempts = []
    for attempt in range(first_attempt, retries + 1):
        if attempt:
            sleep(pause.total_seconds())
        attempts.append(_fetch_records(service, requests, attempt))
        failed = attempts[-1].where(~succeeded())
        if failed.isEmpty():
            break
        requests = failed.select(*requests.columns)
    else:
        if alert:
            alert(failed)
    return union_all(attempts)


def retry_summary(calls: DataFrame, retries: int = MAX_RETRIES) -> DataFrame:
    """Summarize `fetch_with_retries` by run and `round_no`, with call counts and `given_up` URLs."""
    retries_exhausted = (F.col("attempt") == retries) & ~succeeded()
    return calls.groupBy("run_id", F.col("attempt").alias("round_no")).agg(
        F.count("*").alias("requested"),
        F.count_if(succeeded()).alias("succeeded"),
        F.count_if(~succeeded()).alias("failed"),
        F.sort_array(F.collect_list(F.when(retries_exhausted, F.col("url")))).alias(
            "given_up"
        ),
    )


def _fetch_list_pages(service: Service, requests: DataFrame) -> DataFrame:
    return materialize(plan.parse_pages(service.list_pages(requests)))


def _fetch_records(service: Service, requests: DataFrame, attempt: int) -> DataFrame:
    """Fetch records and materialize them to shared storage so recomputation can't repeat the calls."""
    return materialize(service.fetch(requests, attempt))


class _CommittedCalls(NamedTuple):
    """Committed calls, with a separate copy of the failures to avoid a full scan."""

    calls: DataFrame
    failed: DataFrame


class _CallLog:
    """Extraction outputs, partitioned by run date."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pass_on: Callable[[DataFrame], None] | None,
    ):
        self._spark, self._pass_on = spark, pass_on
        self._fetched = PartitionedOutput(
            spark, f"{root}/fetched", ["run_date"], _LISTING_KEY
        )
        self._errors = PartitionedOutput(
            spark, f"{root}/errors", ["run_date"], ["response_id"]
        )
        self._given_up = PartitionedOutput(
            spark, f"{root}/given_up", ["run_date"], _LISTING_KEY
        )

    def resume(self, runs: DataFrame) -> DataFrame:
        """Return the records these runs already fetched, and replay their stored calls to `pass_on`."""
        start_date, end_date = runs.agg(F.min("run_date"), F.max("run_date")).first()

        def read_run_calls(output: PartitionedOutput) -> DataFrame:
            calls = output.read(_CALLS_SCHEMA).where(
                F.col("run_date").between(start_date, end_date)
            )
            return calls.join(runs.select("run_id"), "run_id", "left_semi")

        fetched = read_run_calls(self._fetched)
        if self._pass_on:
            self._pass_on(fetched.union(read_run_calls(self._errors)))
        return fetched

    def commit_chunks(
        self,
        requests: DataFrame,
        service: Service,
        fetch: Callable[[DataFrame], DataFrame],
    ) -> _CommittedCalls:
        """Fetch, commit and forward each chunk sequentially, and return the calls from all chunks."""
        empty_df = empty_frame(self._spark, _CALLS_SCHEMA)
        has_response = F.isnotnull("response_id")
        call_dfs, failed_dfs = [empty_df], [empty_df]
        for chunk in iter_chunks(requests, service.chunk_size):
            call_dfs.append(calls := fetch(chunk))
            failed_dfs.append(failed := materialize(calls.where(~succeeded())))
            outputs = {
                self._fetched: calls.where(succeeded()),
                self._errors: with_error_envelopes(failed.where(has_response)),
            }
            parallel_map(lambda entry: entry[0].append_new(entry[1]), outputs.items())
            if self._pass_on:
                self._pass_on(calls.where(has_response))
        return _CommittedCalls(union_all(call_dfs), union_all(failed_dfs))

    def give_up(self, requests: DataFrame) -> None:
        self._given_up.append_new(requests)
