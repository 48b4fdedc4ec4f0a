"""Platform monitoring: change volume, load latency and REST service health."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.clock import timestamp_ntz_lit
from lakeferry.jobs import failure_model
from lakeferry.queries.inputs import FIRST_DAY, NOW, QueryInputs
from lakeferry.reports import changes as reports
from lakeferry.streaming.monitors import (
    ChangeCounts,
    DeliveryBursts,
    ErrorRates,
    FileLoadMatch,
)

TRAINED_UNTIL = datetime(2024, 3, 1)


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change stream's inserts, updates, deletes and late rows per hour of commit time."""
    inputs = QueryInputs(spark, data_dir)
    monitor = ChangeCounts(spark, inputs.scratch)
    monitor.follow(inputs.stream("workorder_changes"))
    return monitor.read()


def stream_api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute API error rates per entity over ten-minute windows that slide every five minutes."""
    inputs = QueryInputs(spark, data_dir)
    monitor = ErrorRates(spark, inputs.scratch)
    monitor.follow(inputs.stream("api_responses"))
    return monitor.read()


def stream_file_load_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new files to completed loads and flag files not loaded within an hour."""
    inputs = QueryInputs(spark, data_dir)
    monitor = FileLoadMatch(spark, inputs.scratch)
    monitor.follow(inputs.stream("lake_files"), inputs.stream("load_history"))
    return monitor.read()


def stream_delivery_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's delivery bursts and when each closed after 120 seconds of inactivity."""
    inputs = QueryInputs(spark, data_dir)
    monitor = DeliveryBursts(spark, inputs.scratch)
    monitor.follow(inputs.stream("api_responses"))
    return monitor.read()


def replication_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail replication lag from source commit to lake, per landing day."""
    return reports.lag_quantiles(QueryInputs(spark, data_dir).read("workorder_changes"))


def hot_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: work orders and accounts that each produce at least 0.5% of all changes."""
    changes = QueryInputs(spark, data_dir).read("workorder_changes")
    return reports.hot_keys(changes, ["workorder_id", "account_id"])


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly change volume with its baseline, flagging spikes and stalls."""
    changes = QueryInputs(spark, data_dir).read("workorder_changes")
    return reports.volume_anomalies(changes, datetime.combine(FIRST_DAY, time()), NOW)


def api_failure_model(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Train and save the failure model on calls before `trained_until`, then score the rest."""
    inputs = QueryInputs(spark, data_dir)
    features = failure_model.call_features(inputs.read("api_responses"))
    model_table = inputs.table("model")
    is_training = F.col("requested_at") < timestamp_ntz_lit(trained_until)
    failure_model.train(features.where(is_training), model_table)
    scored = failure_model.score(features.where(~is_training), model_table)
    return scored.select("response_id", "failed", "failure_probability")
