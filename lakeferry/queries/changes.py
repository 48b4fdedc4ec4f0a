"""Batch and streaming CDC queries that rebuild replicated tables and process their changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.jobs.current import Replica, write_current_tables
from lakeferry.operators import changelog
from lakeferry.queries.inputs import FIRST_DAY, LAST_DAY, QueryInputs
from lakeferry.reports import changes as reports
from lakeferry.reports import hierarchies
from lakeferry.schemas import WORKORDER_COLUMNS, WORKORDER_KEY
from lakeferry.streaming.replication import (
    AccountTotals,
    deduplicate_changes,
    apply_change_stream,
)

RESTORE_POINT = datetime(2024, 3, 7)
AUDITED_COLUMNS = (
    "account_id",
    "status",
    "priority",
    "amount",
    "billable",
    "due_date",
    "site_code",
    "invoice_no",
)


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current work orders from snapshot and changes, write them and read them back."""
    inputs = QueryInputs(spark, data_dir)
    current_df = changelog.current_rows(
        inputs.workorder_log().drop("landed_at"), WORKORDER_KEY
    )
    table = inputs.table("workorders")
    last_op = F.col("op").alias("last_op")
    table.replace(current_df.select(*WORKORDER_COLUMNS, "channel", "updated", last_op))
    return table.read()


def cdc_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes into a stored replica by landing date and return daily merge metrics."""
    inputs = QueryInputs(spark, data_dir)
    changes = inputs.read("workorder_changes")
    replica = Replica(spark, f"{inputs.scratch}/replica", WORKORDER_KEY)
    replica.seed(inputs.read("workorder_snapshot"), changes)
    return replica.merge_and_account(changes, "amount")


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each work order with its validity interval (SCD Type 2)."""
    history = changelog.row_history(
        QueryInputs(spark, data_dir).workorder_log(), WORKORDER_KEY
    )
    return history.select(
        *WORKORDER_COLUMNS, "channel", "valid_from", "valid_to", "is_current"
    )


def cdc_state_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = RESTORE_POINT
) -> DataFrame:
    """Return each work order's actual state as of `instant` and the state known at that time."""
    log = QueryInputs(spark, data_dir).workorder_log()
    return changelog.state_as_of(
        log, WORKORDER_KEY, instant, ["status", "amount", "change_id"]
    )


def cdc_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day work order counts, amounts and overdue totals by status."""
    return reports.daily_backlog(
        QueryInputs(spark, data_dir).workorder_log(), FIRST_DAY, LAST_DAY
    )


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of work order changes, with old and new values."""
    log = QueryInputs(spark, data_dir).workorder_log()
    return changelog.column_changes(log, WORKORDER_KEY, AUDITED_COLUMNS)


def cdc_apply_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that can't be applied cleanly, with the resolution policy for each."""
    return changelog.find_apply_conflicts(
        QueryInputs(spark, data_dir).workorder_log(), WORKORDER_KEY
    )


def cdc_current_state_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the current state of all lake tables at once."""
    inputs = QueryInputs(spark, data_dir)
    current_df = write_current_tables(inputs.lake().rows(), f"{inputs.scratch}/current")
    return current_df.select("folder", "id", "updated", "file_id", "cells", "versions")


def workorder_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current work order with its family, the group connected by follow-up links."""
    workorders = QueryInputs(spark, data_dir).current_workorders("parent_id", "amount")
    return hierarchies.workorder_families(workorders)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a work order replica from the change stream, keeping deletes as tombstones."""
    inputs = QueryInputs(spark, data_dir)
    replica = Replica(spark, f"{inputs.scratch}/replica", WORKORDER_KEY)
    snapshot = inputs.read("workorder_snapshot")
    changes = inputs.stream("workorder_changes")
    apply_change_stream(snapshot, changes, replica, f"{inputs.scratch}/checkpoint")
    return replica.read().select(
        WORKORDER_KEY,
        (~changelog.is_live()).alias("is_deleted"),
        "change_id",
        "updated",
        "account_id",
        "status",
        "amount",
        "due_date",
    )


def stream_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's work order totals from the change stream."""
    inputs = QueryInputs(spark, data_dir)
    totals = AccountTotals(spark, inputs.scratch)
    totals.follow(inputs.read("workorder_snapshot"), inputs.stream("workorder_changes"))
    return totals.read()


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, dropping events replayed after replication restarts."""
    inputs = QueryInputs(spark, data_dir)
    output = inputs.table("changes")
    deduplicate_changes(
        inputs.stream("workorder_changes"), output, f"{inputs.scratch}/checkpoint"
    )
    return output.read().drop("fingerprint")
