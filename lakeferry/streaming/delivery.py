"""The delivery stream: buffer fetched responses, convert them and append them to their tables."""

from datetime import timedelta
from threading import Event
from time import monotonic

from pyspark.sql import DataFrame

from lakeferry.jobs.delivery import EntityStore
from lakeferry.schemas import SCHEMAS
from lakeferry.settings import BUFFER_BYTES, BUFFER_INTERVAL
from lakeferry.sinks.files import get_file_system
from lakeferry.sinks.table import Batch
from lakeferry.sources.tables import stream_parquet
from lakeferry.streaming.runner import run_batches

_POLL_INTERVAL_SECONDS = 1


def deliver_stream(
    responses_path: str,
    store: EntityStore,
    checkpoint: str,
    entity: str | None = None,
    until: Event | None = None,
    buffer_bytes: int = BUFFER_BYTES,
    buffer_interval: timedelta = BUFFER_INTERVAL,
) -> None:
    """Deliver the response files that arrive at a path, for all entities or one.

    Pending responses are flushed immediately. If `until` is given, keep running until it is set,
    flushing whenever `buffer_bytes` have arrived or `buffer_interval` has elapsed. Each flush drains
    the whole backlog, so the buffer size never limits throughput. The store skips responses it
    already has, so duplicate responses and replayed batches don't create duplicate rows.
    """
    fs = get_file_system(store.spark, responses_path)
    responses = stream_parquet(store.spark, responses_path, SCHEMAS["api_responses"])
    responses = responses.where(responses.entity.isin(store.entities(entity)))

    def flush(batch_df: DataFrame, _batch: Batch) -> None:
        store.deliver(batch_df, entity).or_raise()

    def get_total_bytes() -> int:
        return fs.size(responses_path) if fs.exists(responses_path) else 0

    while True:
        flush_threshold = get_total_bytes() + buffer_bytes
        flush_deadline = monotonic() + buffer_interval.total_seconds()
        run_batches(responses, checkpoint, flush)
        if until is None or until.is_set():
            return
        while (
            monotonic() < flush_deadline
            and get_total_bytes() < flush_threshold
            and not until.is_set()
        ):
            until.wait(min(_POLL_INTERVAL_SECONDS, flush_deadline - monotonic()))
