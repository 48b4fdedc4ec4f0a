"""Warehouse load reports: freshness, audits, reconciliation and load duration."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.clock import (
    HOUR,
    MICROSECOND,
    SECOND,
    elapsed,
    timestamp_ntz_lit,
    period_start,
)
from lakeferry.functions.columns import zero_if_null, sum_if
from lakeferry.operators.raw import signature_counts
from lakeferry.plans.lake import data_files
from lakeferry.plans.loads import has_failed, was_loaded
from lakeferry.settings import (
    ERROR_AFTER_HOURS,
    MEGABYTE,
    SYNC_BUDGET,
    SYNC_PERIOD,
    WARN_AFTER_HOURS,
)
from lakeferry.sinks.scratch import materialize

_MIN_SAMPLES = 3


def distinct_loads(history: DataFrame) -> DataFrame:
    """Deduplicate the load history. Rows with the same `load_id` are exact duplicates."""
    return history.dropDuplicates(["load_id"])


def freshness(
    catalog: DataFrame,
    history: DataFrame,
    now: datetime,
    warn_after_hours: int = WARN_AFTER_HOURS,
    error_after_hours: int = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Classify each table as pass, warn or error by the age of its last successful load.

    A table with no successful load is reported as an error.
    """
    last_loads = (
        history.where(was_loaded() & (F.col("finished_at") <= timestamp_ntz_lit(now)))
        .groupBy("table_name")
        .agg(F.max("finished_at").alias("last_loaded_at"))
    )
    last_loaded_at = F.col("last_loaded_at")
    status = (
        F.when(
            last_loaded_at >= timestamp_ntz_lit(now - warn_after_hours * HOUR), "pass"
        )
        .when(
            last_loaded_at >= timestamp_ntz_lit(now - error_after_hours * HOUR), "warn"
        )
        .otherwise("error")
    )
    return (
        catalog.select("table_name")
        .distinct()
        .join(last_loads, "table_name", "left")
        .withColumns(
            {
                "age_seconds": elapsed(last_loaded_at, timestamp_ntz_lit(now), SECOND),
                "freshness": status,
            }
        )
    )


def sync_periods(history: DataFrame, period: timedelta = SYNC_PERIOD) -> DataFrame:
    """Report succeeded tables, failed tables, load totals and the status code per sync period."""
    failed = F.col("failed")
    table = F.col("table_name")
    return (
        distinct_loads(history)
        .groupBy(period_start(F.col("started_at"), period).alias("period_start"), table)
        .agg(
            F.bool_or(has_failed()).alias("failed"),
            F.count("*").alias("loads"),
            sum_if(was_loaded(), "rows_loaded").alias("rows"),
        )
        .groupBy("period_start")
        .agg(
            F.sort_array(F.collect_list(F.when(~failed, table))).alias(
                "succeeded_tables"
            ),
            F.sort_array(F.collect_list(F.when(failed, table))).alias("failed_tables"),
            F.sum("loads").alias("load_count"),
            F.sum("rows").alias("rows_loaded"),
            F.when(F.bool_or(failed), 500).otherwise(200).alias("status_code"),
        )
    )


def load_audit(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Check that each data file was fully loaded exactly once, and flag loads of unknown files."""
    load_counts = (
        distinct_loads(history)
        .groupBy("file_id")
        .agg(
            F.count_if(was_loaded()).alias("good"),
            F.count_if(has_failed()).alias("bad"),
            F.sum(F.when(was_loaded(), F.col("rows_loaded"))).alias("counted"),
        )
    )
    success_count = F.col("good")
    row_counts_match = F.col("counted") == F.col("footer_rows")
    finding = (
        F.when(F.isnull("folder"), "unknown_file")
        .when(success_count.isNull(), "never_tried")
        .when(success_count == 0, "failed")
        .when(success_count > 1, "doubled")
        .when(row_counts_match.isNull(), "unverified")
        .when(~row_counts_match, "miscounted")
        .otherwise("ok")
    )
    return (
        data_files(listing)
        .join(load_counts, "file_id", "full")
        .select(
            "file_id",
            "folder",
            zero_if_null(success_count).alias("good_loads"),
            zero_if_null("bad").alias("failed_loads"),
            zero_if_null("counted").alias("rows_loaded"),
            finding.alias("finding"),
        )
    )


def reconcile(
    lake_rows: DataFrame, raw_rows: DataFrame, match_columns: Sequence[str]
) -> DataFrame:
    """Count a raw table's matched, missing, duplicate and unexpected rows per `updated` date."""
    lake_count = F.col("in_lake")
    warehouse_count = F.col("in_warehouse")
    matched_count = F.least(lake_count, warehouse_count)
    return (
        signature_counts(lake_rows, raw_rows, match_columns)
        .groupBy(F.substring("updated", 1, len("yyyy-MM-dd")).alias("day"))
        .agg(
            F.sum(lake_count).alias("in_lake"),
            F.sum(warehouse_count).alias("in_warehouse"),
            F.sum(matched_count).alias("matched"),
            F.sum(lake_count - matched_count).alias("missing"),
            sum_if(lake_count > 0, warehouse_count - matched_count).alias("doubled"),
            sum_if(lake_count == 0, warehouse_count).alias("unexplained"),
        )
    )


def fit_duration_model(
    listing: DataFrame, history: DataFrame, budget: timedelta = SYNC_BUDGET
) -> DataFrame:
    """Fit a linear regression of load duration on file size for each table.

    `budget_mb` is the estimated maximum file size that can be loaded within `budget`.
    """
    size_mb = F.col("size_bytes") / MEGABYTE
    duration = elapsed(F.col("started_at"), F.col("finished_at")) / (
        SECOND // MICROSECOND
    )
    samples = materialize(
        distinct_loads(history.where(was_loaded()))
        .join(listing, "file_id")
        .select("table_name", size_mb.alias("mb"), duration.alias("seconds"))
    )
    can_fit = (F.count("*") >= _MIN_SAMPLES) & (F.min("mb") < F.max("mb"))
    coefficients = samples.groupBy("table_name").agg(
        F.count("*").alias("samples"),
        F.when(can_fit, F.regr_intercept("seconds", "mb")).alias("base_seconds"),
        F.when(can_fit, F.regr_slope("seconds", "mb")).alias("seconds_per_mb"),
    )
    intercept = F.col("base_seconds")
    slope = F.col("seconds_per_mb")
    residual = F.col("seconds") - intercept - slope * F.col("mb")
    # Compute residuals in a second pass: deriving them from sums loses precision in a close fit.
    return (
        samples.join(coefficients, "table_name")
        .groupBy(*coefficients.columns)
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
        .withColumn(
            "budget_mb", F.when(slope > 0, (budget.total_seconds() - intercept) / slope)
        )
    )
