"""CDC stream metrics: backlog, replication lag, hot keys and hourly volume anomalies."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.clock import (
    HOUR,
    SECOND,
    elapsed,
    timestamp_ntz_lit,
    period_start,
)
from lakeferry.functions.columns import money_sum, zero_if_null, sum_if
from lakeferry.operators.changelog import end_of_day_spans, select_log_columns
from lakeferry.schemas import WORKORDER_KEY

_LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def daily_backlog(changelog: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return end-of-day work order counts, amounts and overdue counts by day and status."""
    projected_log = select_log_columns(
        changelog, WORKORDER_KEY, ["status", "amount", "due_date"]
    )
    due_date, day = F.col("due_date"), F.col("day")
    # Pre-aggregate rows with the same date span before exploding by day. To reduce the number of
    # groups, clamp earlier due dates to the day before the span and null those not overdue in it.
    day_before_span = F.date_sub("from_day", 1)
    clamped_due_date = F.when(
        due_date < F.col("to_day"), F.greatest(due_date, day_before_span)
    )
    return (
        end_of_day_spans(projected_log, WORKORDER_KEY, first_day, last_day)
        .withColumns(
            {"status": F.lower(F.trim("status")), "due_date": clamped_due_date}
        )
        .groupBy("status", "from_day", "to_day", "due_date")
        .agg(F.count("*").alias("workorders"), F.sum("amount").alias("amount"))
        .withColumn("day", F.explode(F.sequence("from_day", "to_day")))
        .groupBy("day", "status")
        .agg(
            F.sum("workorders").alias("workorders"),
            money_sum("amount").alias("total_amount"),
            sum_if(due_date < day, "workorders").alias("overdue"),
        )
    )


def lag_quantiles(changes: DataFrame) -> DataFrame:
    """Return the max and approximate quantiles of commit-to-lake lag in seconds per landing day."""
    lag = elapsed(F.col("updated"), F.col("landed_at"), SECOND)
    quantiles = F.percentile_approx(
        lag, list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        changes.groupBy(F.to_date("landed_at").alias("landed_day"))
        .agg(
            F.count("*").alias("changes"),
            F.max(lag).alias("max_lag"),
            quantiles.alias("lags"),
        )
        .withColumns(
            {name: F.get("lags", index) for index, name in enumerate(_LAG_QUANTILES)}
        )
        .drop("lags")
    )


def hot_keys(
    changes: DataFrame, columns: Sequence[str], share_denominator: int = 200
) -> DataFrame:
    """Find values that account for at least 1 / `share_denominator` of a column's non-null rows.

    Counts are exact. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    columns = list(columns)
    key_counts = (
        changes.unpivot([], columns, "key_column", "key_value")
        .where(F.isnotnull("key_value"))
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("estimated_changes"))
    )
    non_null_counts = changes.agg(*(F.count(name).alias(name) for name in columns))
    # Small enough to broadcast: one row per key column.
    totals = F.broadcast(
        non_null_counts.unpivot([], columns, "key_column", "total_changes")
    )
    is_hot = F.col("estimated_changes") * share_denominator >= F.col("total_changes")
    return key_counts.join(totals, "key_column").where(is_hot)


def volume_anomalies(
    changes: DataFrame, start: datetime, end: datetime, threshold: float = 3.5
) -> DataFrame:
    """Detect anomalies in hourly change volume using a modified z-score (median and MAD).

    Baselines are computed per hour of day, separately for weekdays and weekends. Hours with no
    changes are also scored, since a silent outage is the most important anomaly to detect.
    """
    updated, score = F.col("updated"), F.col("score")
    hourly_counts = (
        changes.where(
            (updated >= timestamp_ntz_lit(start)) & (updated < timestamp_ntz_lit(end))
        )
        .groupBy(period_start(updated, HOUR).alias("hour_start"))
        .count()
    )
    hours = changes.sparkSession.range((end - start) // HOUR).select(
        (timestamp_ntz_lit(start) + F.lit(HOUR) * F.col("id")).alias("hour_start")
    )
    is_weekend = F.weekday(F.to_date("hour_start")) >= 5
    baseline_window = Window.partitionBy("hour_of_day", "is_weekend")
    residual = F.col("changes") - F.col("expected")
    anomaly = (
        F.when(score > threshold, "surge")
        .when(score < -threshold, "drop")
        .otherwise("none")
    )
    return (
        hours.join(hourly_counts, "hour_start", "left")
        .select("hour_start", zero_if_null("count").alias("changes"))
        .withColumns({"hour_of_day": F.hour("hour_start"), "is_weekend": is_weekend})
        .withColumn("expected", F.median("changes").over(baseline_window))
        .withColumn("deviation", F.median(F.abs(residual)).over(baseline_window))
        .withColumn(
            "score", residual / F.greatest(F.col("deviation") * _MAD_TO_SIGMA, F.lit(1))
        )
        .withColumn("anomaly", anomaly)
        .drop("hour_of_day", "is_weekend")
    )
