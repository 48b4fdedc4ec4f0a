"""Live REST source: signed GET requests sent from parallel tasks under a shared rate limit."""

import secrets
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.functions.clock import EPOCH, MILLISECOND
from lakeferry.operators.frames import local_frame
from lakeferry.plans.requests import is_probe, with_query_filter
from lakeferry.settings import COMMIT_INTERVAL, RATE_LIMIT, RATE_PERIOD, RETRY_DELAY
from lakeferry.sources.oauth import Credentials

_RESPONSE_SCHEMA = "requested_at timestamp_ntz, received_at timestamp_ntz, http_status int, body string"
_TIMEOUT_SECONDS = 60
_CALLS_PER_BATCH = 256

# Takes the prepared request and the row it was built from; returns the status code and body.
Transport = Callable[[Request, Mapping], tuple[int, str]]


def over_network(request: Request, _row: Mapping) -> tuple[int, str]:
    """Send a request with urllib (default transport). Error statuses are returned, not raised."""
    try:
        response = urlopen(request, timeout=_TIMEOUT_SECONDS)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


class Clock:
    """The system clock. Substitute a fake to simulate a run without sleeping."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True)
class RateLimitedClient:
    """A per-task client that throttles requests and signs each one just before sending it."""

    credentials: Credentials
    seconds_apart: float
    transport: Transport
    clock: Clock

    def call(self, row: Mapping, previous: float) -> tuple[float, dict]:
        """Send the request for `row`, at least `seconds_apart` after the `previous` send time."""
        self.clock.sleep(max(0.0, previous + self.seconds_apart - self.clock.now()))
        sent_at = self.clock.now()
        url = quote(row["_url"], safe="%/:")
        query = dict(row["_query"])
        auth_header = self.credentials.header(
            url, query, secrets.token_hex(16), int(sent_at)
        )
        request = Request(
            f"{url}?{urlencode(query, quote_via=quote)}" if query else url
        )
        request.add_header("Content-Type", "application/json")
        request.add_unredirected_header("Authorization", auth_header)
        try:
            status, body = self.transport(request, row)
        except (OSError, HTTPException):
            status, body = None, None
        return sent_at, {
            "requested_at": EPOCH + timedelta(seconds=sent_at),
            "received_at": EPOCH + timedelta(seconds=self.clock.now()),
            "http_status": status,
            "body": body,
        }


class HttpService:
    """Sends requests from up to `workers` tasks that share `limit` requests per `period` equally.

    Each task throttles itself independently and also waits before its first request, so the rate
    limit holds without coordination, including across consecutive steps and task retries.
    Speculative execution is rejected because it would send duplicate requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        credentials: Credentials,
        workers: int = 5,
        limit: int = RATE_LIMIT,
        period: timedelta = RATE_PERIOD,
        retry_pause: timedelta = RETRY_DELAY,
        transport: Transport = over_network,
        clock: Clock | None = None,
        commit_interval: timedelta = COMMIT_INTERVAL,
    ):
        workers = min(workers, limit)
        if workers < 1:
            raise ValueError("workers and limit must be at least 1")
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise ValueError(
                "turn spark.speculation off, as it would send requests twice"
            )
        self.base_url = base_url.rstrip("/")
        self.retry_pause = retry_pause
        self.chunk_size = max(limit * commit_interval // max(period, MILLISECOND), 1)
        self._spark = spark
        self._workers = workers
        interval_seconds = period.total_seconds() / (limit // workers)
        self._caller = RateLimitedClient(
            credentials, interval_seconds, transport, clock or Clock()
        )

    def runs(
        self,
        entity: str,
        run_date: date,
        fullload: str | None,
        query_filter: Column | None = None,
    ) -> DataFrame:
        """Return a single run with a deterministic ID, so rerunning the same extract reuses it."""
        schema = "entity string, run_date date, fullload string"
        run_df = local_frame(self._spark, [(entity, run_date, fullload)], schema)
        run_df = with_query_filter(run_df, query_filter)
        return run_df.select(F.xxhash64(*run_df.columns).alias("run_id"), "*")

    def list_pages(self, requests: DataFrame) -> DataFrame:
        offset = F.when(~is_probe(), F.col("page_offset").cast("string"))
        query = F.create_map(F.lit("q"), "query_filter", F.lit("offset"), offset)
        responses = self._send(
            requests,
            url=F.concat_ws("/", F.lit(self.base_url), "entity"),
            query=F.map_filter(query, lambda _, value: value.isNotNull()),
        )
        return responses.select(*requests.columns, "body")

    def fetch(self, requests: DataFrame, attempt: int) -> DataFrame:
        empty_query = F.create_map().cast("map<string,string>")
        responses = self._send(
            requests.withColumn("attempt", F.lit(attempt)), F.col("url"), empty_query
        )
        key_columns = ("run_id", "url", "attempt", "requested_at")
        return responses.withColumn("response_id", F.xxhash64(*key_columns))

    def _send(self, requests: DataFrame, url: Column, query: Column) -> DataFrame:
        """Send requests lazily. Each action resends them, so callers must materialize the result."""
        client = self._caller
        response_schema = StructType.fromDDL(_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(response_schema)

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last_sent_at = client.clock.now()
            for batch in batches:
                for start in range(0, batch.num_rows, _CALLS_PER_BATCH):
                    chunk = batch.slice(start, _CALLS_PER_BATCH)
                    responses = []
                    for row in chunk.to_pylist():
                        last_sent_at, response = client.call(row, last_sent_at)
                        responses.append(response)
                    columns = pa.RecordBatch.from_pylist(
                        responses, arrow_schema
                    ).columns
                    names = chunk.schema.names + arrow_schema.names
                    yield pa.RecordBatch.from_arrays(chunk.columns + columns, names)

        prepared_df = requests.withColumns({"_url": url, "_query": query})
        return (
            prepared_df.repartition(self._workers)
            .mapInArrow(
                send_batches, StructType([*prepared_df.schema, *response_schema])
            )
            .drop("_url", "_query")
        )
