"""Status checks, error envelopes and request load metrics for REST service calls."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions import json
from lakeferry.functions.clock import MICROSECOND, since_epoch
from lakeferry.functions.columns import floor_div, zero_if_null
from lakeferry.settings import RATE_PERIOD

OK = 200
TOO_MANY_REQUESTS = 429
# Fallback envelope message for when the service returned no error document.
CONNECTION_MESSAGE = "url failed due connection issue"
_PERIODS_PER_BLOCK = 12


def succeeded() -> Column:
    """Check whether a call returned HTTP 200; false if there was no response."""
    return F.equal_null("http_status", F.lit(OK))


def is_throttled() -> Column:
    """Check whether a call was rate limited (HTTP 429)."""
    return F.equal_null("http_status", F.lit(TOO_MANY_REQUESTS))


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`."""
    return responses.dropDuplicates(["response_id"])


def with_error_envelopes(calls: DataFrame) -> DataFrame:
    """Return failed calls with a JSON `envelope` that includes the request URL.

    The envelope holds the service's error object, or a fallback `msg` if there was none. Its
    `title`, `status` and `error_codes` are added as columns.
    """
    problem = F.col("problem")
    message = F.lit(CONNECTION_MESSAGE)
    payload = F.coalesce(problem, F.create_map(F.lit("msg"), message.cast("variant")))
    envelope = F.map_concat(
        F.map_filter(payload, lambda key, _: key != "url"),
        F.create_map(F.lit("url"), F.col("url").cast("variant")),
    )
    error_codes = F.transform(
        json.elements(problem["o:errorDetails"]),
        lambda detail: F.try_variant_get(detail, "$.errorCode", "string"),
    )
    return (
        calls.where(~succeeded())
        .withColumn(
            "problem",
            F.when(F.isnotnull("http_status"), json.parse_object(F.col("body"))),
        )
        .select(
            *calls.columns,
            F.to_json(envelope).alias("envelope"),
            F.when(problem.isNull(), message).alias("msg"),
            json.string(problem["title"]).alias("title"),
            json.integer(problem["status"], "int").alias("status"),
            F.coalesce(F.array_compact(error_codes), F.array()).alias("error_codes"),
        )
    )


def compute_request_loads(
    calls: DataFrame, period: timedelta = RATE_PERIOD
) -> DataFrame:
    """Compute `requests`, `refused` (throttled requests) and `load` per run and timestamp.

    The load is the run's request count over the trailing `period`. Each run is partitioned into
    time blocks that overlap by one period, so a long run is spread across tasks.
    """
    period_micros = period // MICROSECOND
    micros = F.col("micros")
    start_block = floor_div(micros, period_micros * _PERIODS_PER_BLOCK)
    end_block = floor_div(micros + period_micros, period_micros * _PERIODS_PER_BLOCK)

    def running_total(offset: int) -> Column:
        window = Window.partitionBy("run_id", "block").orderBy(micros)
        return F.sum("requests").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return (
        calls.groupBy("run_id", "requested_at")
        .agg(
            F.count("*").alias("requests"), F.count_if(is_throttled()).alias("refused")
        )
        .withColumn("micros", since_epoch(F.col("requested_at")))
        .withColumn("block", F.explode(F.sequence(start_block, end_block)))
        # Two cumulative sums take linear time; a sliding frame would be recomputed for each row.
        .withColumn(
            "load", running_total(0) - zero_if_null(running_total(-period_micros))
        )
        .where(F.col("block") == start_block)
        .drop("micros", "block")
    )
