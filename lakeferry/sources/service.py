"""The REST service interface, and an implementation that replays recorded responses."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.calls import succeeded
from lakeferry.operators.grouped import latest_per_key
from lakeferry.plans.requests import RUN_COLUMNS, is_probe, with_query_filter
from lakeferry.sinks.scratch import materialize

RESPONSE_COLUMNS = (
    "attempt",
    "response_id",
    "requested_at",
    "received_at",
    "http_status",
    "body",
)


class Service(Protocol):
    """Executes DataFrames of requests. `http_status` is null if no response was received."""

    base_url: str
    retry_pause: timedelta
    # Number of records to fetch before persisting their API calls.
    chunk_size: int

    def runs(
        self,
        entity: str,
        run_date: date,
        fullload: str | None,
        query_filter: Column | None = None,
    ) -> DataFrame:
        """Return an entity's nightly extraction runs for `run_date`, each with its `query_filter`."""

    def list_pages(self, requests: DataFrame) -> DataFrame:
        """Add the response `body` for each `entity`, `query_filter` and `page_offset`."""

    def fetch(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Call each `url` once and add the `RESPONSE_COLUMNS`."""


class RecordedService:
    """Replays the recorded responses of earlier runs for reprocessing or auditing.

    Requests are joined to responses on the `match_on` columns.
    """

    retry_pause = timedelta(0)
    chunk_size = 100_000_000

    def __init__(
        self,
        pages: DataFrame,
        responses: DataFrame,
        base_url: str,
        match_on: Sequence[str] = ("run_id", "record_id"),
    ):
        self.base_url = base_url
        self._pages = pages
        self._keys = list(match_on)
        self._responses = responses.select(*match_on, *RESPONSE_COLUMNS)

    def all_runs(self, query_filter: Column | None = None) -> DataFrame:
        """Return every run that has a recorded probe request."""
        probed_runs = self._pages.where(is_probe()).select(*RUN_COLUMNS).distinct()
        return with_query_filter(probed_runs, query_filter)

    def runs(
        self,
        entity: str,
        run_date: date,
        fullload: str | None,
        query_filter: Column | None = None,
    ) -> DataFrame:
        return self.all_runs(query_filter).where(
            (F.col("entity") == entity)
            & (F.col("run_date") == run_date)
            & F.col("fullload").eqNullSafe(fullload)
        )

    def list_pages(self, requests: DataFrame) -> DataFrame:
        join_keys = ["run_id", "page_offset"]
        return requests.join(self._pages.select(*join_keys, "body"), join_keys, "left")

    def fetch(self, requests: DataFrame, attempt: int) -> DataFrame:
        is_current_attempt = F.col("attempt") == attempt
        if attempt:
            responses = self._retry_answers.where(is_current_attempt)
        else:
            responses = _deduplicate_responses(
                self._responses.where(is_current_attempt), self._keys
            )
        return requests.join(responses, self._keys, "left").withColumn(
            "attempt", F.lit(attempt)
        )

    @cached_property
    def _retry_answers(self) -> DataFrame:
        """The small set of retry responses, materialized to avoid scanning all bodies on each retry."""
        retries = self._responses.where(F.col("attempt") > 0)
        return materialize(_deduplicate_responses(retries, [*self._keys, "attempt"]))


def _deduplicate_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one response per request: the first success, or the last failure if none succeeded."""
    order_by = [
        succeeded(),
        F.when(succeeded(), F.bitwise_not("response_id")),
        "response_id",
    ]
    return latest_per_key(responses, keys, order_by)
