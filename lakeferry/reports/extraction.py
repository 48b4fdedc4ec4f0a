"""Extraction coverage and rate limit audits. `pages` are list responses parsed by `parse_pages`."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions import json
from lakeferry.functions.columns import prevent_pushdown, sum_if
from lakeferry.operators.calls import (
    deduplicate_responses,
    compute_request_loads,
    succeeded,
)
from lakeferry.operators.documents import FETCH_ORDER, RECORD_KEY
from lakeferry.operators.frames import union_all
from lakeferry.operators.grouped import latest_per_key
from lakeferry.plans.requests import is_full_load, listed_records, run_states
from lakeferry.settings import RATE_LIMIT
from lakeferry.sinks.scratch import materialize


def deleted_records(pages: DataFrame) -> DataFrame:
    """Find previously listed records that are missing from their entity's latest full listing."""
    run_date = F.col("run_date")
    checked_on = F.col("checked_on")
    runs = materialize(run_states(pages).where(F.col("complete")))
    last_full_loads = (
        runs.where(is_full_load())
        .groupBy("entity")
        .agg(F.max(run_date).alias("checked_on"))
    )
    is_relevant = (run_date < checked_on) | ((run_date == checked_on) & is_full_load())
    return (
        listed_records(pages, runs.join(last_full_loads, "entity").where(is_relevant))
        .groupBy("entity", "record_id")
        .agg(
            F.max(run_date).alias("last_listed_on"),
            F.max(checked_on).alias("checked_on"),
        )
        .where(F.col("last_listed_on") < checked_on)
    )


def coverage_gaps(
    pages: DataFrame, entities: DataFrame, start: date, end: date
) -> DataFrame:
    """Find date ranges with no complete nightly run, and when a full load backfilled each."""
    is_complete = F.col("complete")
    run_date = F.col("run_date")
    calendar = entities.distinct().select(
        "entity",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"),
        F.lit(True).alias("due"),
    )
    # Aggregate to one row per entity and run date, regardless of the number of runs.
    daily_coverage = (
        union_all([calendar, run_states(pages)])
        .groupBy("entity", "run_date")
        .agg(
            ((F.count("due") > 0) & (F.count_if(is_complete) == 0)).alias("uncovered"),
            F.count_if(~is_complete).alias("aborted"),
            F.bool_or(is_complete & is_full_load()).alias("heals"),
        )
    )
    window = Window.partitionBy("entity").orderBy(run_date.desc())
    return (
        daily_coverage.withColumn(
            "healed_on", F.min(F.when(F.col("heals"), run_date)).over(window)
        )
        .where(F.col("uncovered"))
        # Gaps and islands: in descending order, date + row number is constant for consecutive days.
        .withColumn("stretch", F.date_add(run_date, F.row_number().over(window)))
        .groupBy("entity", "stretch")
        .agg(
            F.min(run_date).alias("gap_start"),
            F.max(run_date).alias("gap_end"),
            F.count("*").cast("int").alias("nights"),
            F.sum("aborted").alias("aborted_runs"),
            F.min("healed_on").alias("healed_on"),
        )
        .drop("stretch")
    )


def rate_limit_audit(responses: DataFrame, limit: int = RATE_LIMIT) -> DataFrame:
    """Report the peak request rate, rate limit violations and throttled requests per run."""
    exceeds_limit = F.col("load") > limit
    return (
        compute_request_loads(deduplicate_responses(responses))
        .groupBy("run_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("load").alias("peak_load"),
            sum_if(exceeds_limit, "requests").alias("over_limit"),
            F.min(F.when(exceeds_limit, F.col("requested_at"))).alias(
                "first_breach_at"
            ),
            F.sum("refused").alias("refused"),
            sum_if(exceeds_limit, "refused").alias("refused_over_limit"),
        )
    )


def refetch_backlog(responses: DataFrame) -> DataFrame:
    """Find records that are stale or missing because their latest fetch returned no document.

    The daily extraction only refetches these records when they are next modified. This includes
    HTTP 200 responses with a truncated body, which do not trigger a retry.
    """
    status = F.col("http_status")
    error_type = (
        F.when(status.isNull(), "connection")
        .when(~succeeded(), "http")
        .when(~json.is_object(F.col("body")), "malformed")
    )
    attempts = responses.select(
        *RECORD_KEY,
        *FETCH_ORDER,
        "url",
        status,
        prevent_pushdown(error_type).alias("problem")
    )
    last_success_at = F.max(F.when(F.isnull("problem"), F.col("requested_at")))
    return (
        latest_per_key(attempts, RECORD_KEY, FETCH_ORDER, last_good_at=last_success_at)
        .where(F.isnotnull("problem"))
        .withColumnRenamed("requested_at", "last_tried_at")
        .select(
            *RECORD_KEY,
            "url",
            "problem",
            "http_status",
            "last_tried_at",
            "last_good_at"
        )
    )
