"""Plan the API requests of an extraction run and parse its paginated list responses.

A *run* is one nightly extraction of one entity. It probes the list endpoint for the record count,
pages through the IDs and then fetches each record. It is *complete* if the probe and all page
requests succeeded.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import json
from lakeferry.functions.clock import MILLISECOND
from lakeferry.functions.columns import (
    prevent_pushdown,
    floor_div,
    is_true,
    zero_if_null,
)
from lakeferry.operators.frames import union_all
from lakeferry.operators.ordered import with_row_number
from lakeferry.operators.skew import salted_join
from lakeferry.settings import (
    FULL_LOAD,
    PAGE_SIZE,
    RATE_LIMIT,
    RATE_PERIOD,
    RETRY_DELAY,
)
from lakeferry.sinks.scratch import materialize

PROBE_OFFSET = -1
RUN_COLUMNS = ("run_id", "entity", "run_date", "fullload")
_PAGE_KEY = ["run_id", "page_offset"]
# Offsets are 32-bit integers, which limits the number of records that can be listed.
MAX_TOTAL = 2**31

# The API's list filter templates and their date format.
_WINDOW_FILTER = 'lastModifiedDate ON_OR_AFTER "%s" AND lastModifiedDate BEFORE "%s"'
_AFTER_FILTER = 'lastModifiedDate AFTER "%s"'
_DAY_FORMAT = "dd/MM/yyyy"


def is_full_load() -> Column:
    """Return whether a run is a full load (flag "1"). Any other flag, or null, is incremental."""
    return F.equal_null("fullload", F.lit(FULL_LOAD))


def is_probe() -> Column:
    """Return whether a list request only asks for the record count."""
    return F.col("page_offset") == PROBE_OFFSET


def window_filter(run_date: Column) -> Column:
    """Build the API filter for records modified on the day before `run_date`."""
    bounds = (
        F.date_format(day, _DAY_FORMAT) for day in (F.date_sub(run_date, 1), run_date)
    )
    return F.format_string(_WINDOW_FILTER, *bounds)


def after_filter(day: Column) -> Column:
    """Build the API filter for records modified after `day`, with no upper bound."""
    return F.format_string(_AFTER_FILTER, F.date_format(day, _DAY_FORMAT))


def record_url(base_url: str) -> Column:
    """Build a record's URL from the `entity` and `record_id` columns."""
    return F.concat_ws("/", F.lit(base_url), "entity", "record_id")


def with_query_filter(runs: DataFrame, query_filter: Column | None = None) -> DataFrame:
    """Add `query_filter`, which is null for full loads and defaults to yesterday's changes."""
    if query_filter is None:
        query_filter = window_filter(F.col("run_date"))
    return runs.withColumn("query_filter", F.when(~is_full_load(), query_filter))


def probe_requests(runs: DataFrame) -> DataFrame:
    """Return the initial record count request of each run."""
    return runs.select(
        *RUN_COLUMNS, "query_filter", F.lit(PROBE_OFFSET).alias("page_offset")
    )


def parse_pages(responses: DataFrame) -> DataFrame:
    """Replace each list response's body with its parsed `total` and item `ids`, then deduplicate.

    Either column is null if missing from the body. An item without an ID yields a null element.
    """
    page = F.col("page")
    items = json.elements(page["items"])
    ids = F.transform(items, lambda item: F.try_variant_get(item, "$.id", "string"))
    return (
        responses.withColumn("page", prevent_pushdown(json.parse_object(F.col("body"))))
        .withColumn("total", json.integer(page["totalResults"]))
        .withColumn("ids", ids)
        .drop("body", "page")
        .distinct()
    )


def page_requests(pages: DataFrame) -> DataFrame:
    """Explode each probe in the parsed pages into one row per `page_offset` below its total.

    A total above `MAX_TOTAL` raises an error, as its last records could never be listed.
    """
    error = F.raise_error(
        F.format_string("run %s has too many records to list", "run_id")
    )
    max_offset = (
        F.when(F.col("total") > MAX_TOTAL, error)
        .otherwise(F.col("total") - 1)
        .cast("int")
    )
    offsets = F.sequence(F.lit(0), max_offset, F.lit(PAGE_SIZE))
    return (
        _probes(pages)
        .where(F.col("total") > 0)
        .withColumn("page_offset", F.explode(offsets))
    )


def check_pages(pages: DataFrame) -> DataFrame:
    """Reconcile the pages expected from each probe with those the run actually received."""
    received = pages.select(
        *_PAGE_KEY,
        F.array_size("ids").alias("found_items"),
        F.lit(True).alias("requested")
    )
    expected = F.least(F.col("total") - F.col("page_offset"), F.lit(PAGE_SIZE)).cast(
        "int"
    )
    state = (
        F.when(F.isnull("requested"), "unrequested")
        .when(F.isnull("found_items"), "failed")
        .when(F.col("found_items") != expected, "drifted")
        .otherwise("ok")
        .alias("page_state")
    )
    return (
        page_requests(pages)
        .join(received, _PAGE_KEY, "left")
        .select(
            *_PAGE_KEY, "entity", expected.alias("expected_items"), "found_items", state
        )
    )


def run_states(pages: DataFrame) -> DataFrame:
    """Return the probe row of each probed run, with a `complete` flag."""
    probes = _probes(pages)
    page_counts = _needed_pages(pages, probes).groupBy("run_id").count()
    complete = is_true(zero_if_null("count") * PAGE_SIZE >= F.col("total"))
    return (
        probes.join(page_counts, "run_id", "left")
        .withColumn("complete", complete)
        .drop("count")
    )


def listed_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the `record_id` of each item listed by the complete `runs`, including duplicates."""
    return _needed_pages(pages, runs.where(F.col("complete"))).select(
        *runs.columns, F.explode(F.array_compact("ids")).alias("record_id")
    )


def record_urls(pages: DataFrame, base_url: str) -> DataFrame:
    """Return the URL of every listed item, flagging those already listed in the same run."""
    items = materialize(
        pages.where(F.col("page_offset") >= 0)
        .select(*_PAGE_KEY, "entity", F.posexplode("ids").alias("index", "record_id"))
        .where(F.isnotnull("record_id"))
        .select(
            *_PAGE_KEY,
            (F.col("index") + 1).alias("item_no"),
            record_url(base_url).alias("url")
        )
    )
    position = F.shiftleft(F.col("page_offset").cast("bigint"), 32) + F.col("item_no")
    first_positions = items.groupBy("run_id", "url").agg(
        F.min(position).alias("first_place")
    )
    joined_df = salted_join(items, first_positions, ["run_id", "url"], "item_no")
    return joined_df.select(
        *items.columns, (position > F.col("first_place")).alias("is_repeat")
    )


def throttle_schedule(
    requests: DataFrame, limit: int = RATE_LIMIT, period: timedelta = RATE_PERIOD
) -> DataFrame:
    """Assign each URL of a run a `send_ms`, evenly spaced at `limit` requests per `period`."""
    urls = materialize(requests.select("run_id", "url").distinct())
    run_sizes = urls.groupBy("run_id").agg(F.count("*").alias("run_size"))
    scheduled = with_send_times(urls, ["run_id"], ["url"], limit, period)
    joined_df = salted_join(scheduled, run_sizes, ["run_id"], "url", keys_like=urls)
    return joined_df.select("run_id", "url", "run_size", "send_ms")


def schedule_requests(
    pages: DataFrame, calls: DataFrame, base_url: str, workers: int
) -> DataFrame:
    """Assign each request of a run a rate-limited send time and a `worker`.

    A run probes, lists, fetches and then retries, with a delay before each round of retries.
    """
    offset = F.col("page_offset")
    attempt = F.col("attempt")
    list_df = pages.select(
        "run_id",
        F.when(is_probe(), "probe").otherwise("list").alias("step"),
        F.concat_ws("/", F.lit(base_url), "entity").alias("url"),
        "query_filter",
        F.when(~is_probe(), offset).alias("page_offset"),
    )
    step = F.when(attempt == 0, "fetch").otherwise("retry").alias("step")
    fetch_df = calls.select("run_id", step, "url", attempt, "http_status", "body")
    # Nulls sort first, so the probe precedes the list requests, which precede the record fetches.
    order_by = ["attempt", "page_offset", "url"]
    scheduled = with_send_times(
        materialize(union_all([list_df, fetch_df])), ["run_id"], order_by
    )
    return scheduled.withColumns(
        {
            "send_ms": F.col("send_ms")
            + zero_if_null(attempt) * (RETRY_DELAY // MILLISECOND),
            "worker": F.pmod("turn", F.lit(workers)).cast("int"),
        }
    )


def with_send_times(
    requests: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int = RATE_LIMIT,
    period: timedelta = RATE_PERIOD,
) -> DataFrame:
    """Add `turn` and `send_ms` to materialized requests, applying the rate limit per key."""
    send_ms = floor_div((F.col("turn") - 1) * (period // MILLISECOND), limit)
    return with_row_number(requests, keys, order_by, "turn").withColumn(
        "send_ms", send_ms
    )


def _probes(pages: DataFrame) -> DataFrame:
    return pages.where(is_probe()).drop("page_offset", "ids")


def _needed_pages(pages: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the successfully received pages at the expected offsets, joined to their probes."""
    offset = F.col("page_offset")
    received = pages.where(
        (offset >= 0) & (offset % PAGE_SIZE == 0) & F.isnotnull("ids")
    )
    joined_df = salted_join(
        received.select(*_PAGE_KEY, "ids"), probes, ["run_id"], "page_offset"
    )
    return joined_df.where(offset < F.col("total"))
