"""Extract JSON documents from service responses and select each record's current version.

A *document* is an HTTP 200 response body that is a single JSON object. A record is fetched many
times; its *current* document is the most recently requested one, regardless of arrival order.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from lakeferry.functions import json
from lakeferry.functions.clock import timestamp_ntz_lit
from lakeferry.functions.columns import prevent_pushdown, let
from lakeferry.functions.text import from_text, utc_instant
from lakeferry.operators.calls import succeeded
from lakeferry.operators.grouped import latest_per_key
from lakeferry.settings import FULL_LOAD

RECORD_KEY = ("entity", "record_id")
FETCH_ORDER = ("requested_at", "response_id")


def text_at(path: str) -> Column:
    """Extract the string at a dotted path in `doc`; null if missing or not a string."""
    return json.string(json.field(F.col("doc"), path))


def number_at(path: str, data_type: str = "double") -> Column:
    """Extract the number at a dotted path in `doc`; null if missing or not a number."""
    return json.number(json.field(F.col("doc"), path), data_type)


def date_at(path: str) -> Column:
    """Extract the date at a dotted path in `doc`; null unless it is a valid yyyy-MM-dd date."""
    return let(text_at(path), lambda date_str: from_text(date_str, DateType()))


def modified_at() -> Column:
    """Extract the last-modified timestamp from `doc`; null if missing or malformed."""
    return let(text_at("lastModifiedDate"), utc_instant)


def documents(responses: DataFrame, entities: Sequence[str] | None = None) -> DataFrame:
    """Return responses that contain a document, parsed into `doc`. Duplicates are kept."""
    if entities is not None:
        responses = responses.where(F.col("entity").isin(list(entities)))
    return (
        responses.where(succeeded())
        .withColumn("doc", prevent_pushdown(json.parse_document(F.col("body"))))
        .where(F.isnotnull("doc"))
    )


def current_records(
    responses: DataFrame, entities: Sequence[str] | None = None, /, **fields: Column
) -> DataFrame:
    """Return one row per entity and record, with `fields` evaluated on its current `doc`.

    Fields are extracted before deduplication to avoid shuffling response bodies.
    """
    versions_df = documents(responses, entities).select(
        *RECORD_KEY,
        *FETCH_ORDER,
        *(value.alias(name) for name, value in fields.items()),
    )
    return latest_per_key(versions_df, RECORD_KEY, FETCH_ORDER).drop(*FETCH_ORDER)


def record_versions(responses: DataFrame) -> DataFrame:
    """Return each document's `response_id`, record key and `modified_at`. Duplicates are kept."""
    return documents(responses).select(
        "response_id", *RECORD_KEY, prevent_pushdown(modified_at()).alias("modified_at")
    )


def incremental_window(
    versions: DataFrame, run_date: date, flags: Sequence[str]
) -> DataFrame:
    """Return the `record_versions` that a run on `run_date` selects for each `fullload` flag.

    The flag "1" selects every version. Any other value selects those modified on the previous day,
    so the windows of consecutive runs have no overlaps or gaps.
    """
    in_window = F.to_date("modified_at") == run_date - timedelta(days=1)
    return (
        versions.distinct()
        .select(F.explode(F.lit(list(flags))).alias("fullload"), "*")
        .where((F.col("fullload") == FULL_LOAD) | in_window)
    )


def modified_after(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the count and time range of `record_versions` strictly after `cutoff`, per record."""
    return (
        versions.where(F.col("modified_at") > timestamp_ntz_lit(cutoff))
        .groupBy(*RECORD_KEY)
        .agg(
            F.count_distinct("modified_at").alias("versions"),
            F.min("modified_at").alias("first_modified_at"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
