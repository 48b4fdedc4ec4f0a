"""Derive a table's current state and history from its snapshot and CDC events.

A *log* holds both. Every row has the full source row, its commit time `updated` and its ingestion
time `landed_at`. Changes also have `op` (I, U or D) and a `change_id` tiebreaker; both are null in
snapshot rows. Changes always take precedence over the snapshot.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.clock import timestamp_ntz_lit
from lakeferry.functions.columns import (
    MONEY,
    column,
    is_true,
    zero_if_null,
    quoted,
    sum_if,
)
from lakeferry.functions.text import as_text
from lakeferry.operators.frames import union_all
from lakeferry.operators.grouped import latest_per_key
from lakeferry.operators.ordered import with_lead, with_lag

MERGE_OUTCOMES = ("inserted", "replaced", "deleted", "ignored", "stale")


def is_change() -> Column:
    """Check whether a log row is a CDC event rather than a snapshot row."""
    return F.isnotnull("change_id")


def is_live() -> Column:
    """Check whether the source row exists after a log row is applied."""
    return ~F.equal_null("op", F.lit("D"))


def log_order() -> list[Column | str]:
    """Return the sort columns for a key's log rows: snapshot, then changes in commit order."""
    return [is_change(), "updated", "change_id"]


def build_change_log(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the snapshot and changes without merging rows. Missing columns are null."""
    return changes.unionByName(snapshot, allowMissingColumns=True)


def select_log_columns(
    log: DataFrame, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select the key, CDC metadata and `columns` to avoid shuffling unused columns."""
    return log.select(quoted(key), "change_id", "op", "updated", *map(quoted, columns))


def deciding_rows(log: DataFrame, key: str) -> DataFrame:
    """Return the latest log row for each key, including deletes."""
    return latest_per_key(log, [key], log_order())


def current_rows(log: DataFrame, key: str) -> DataFrame:
    """Return the rows currently in the source table."""
    return deciding_rows(log, key).where(is_live())


def row_history(log: DataFrame, key: str) -> DataFrame:
    """Build SCD Type 2 history with `valid_from`, an exclusive `valid_to` and `is_current`.

    Snapshot rows have a null (unbounded) `valid_from`. Only the last change per key and timestamp
    is kept, and a delete leaves a gap.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    versions_df = log.withColumn("valid_from", F.when(is_change(), F.col("updated")))
    return (
        with_lead(versions_df, [key], log_order(), valid_from, "valid_to")
        .where(is_live() & ~is_true(valid_from == valid_to))
        .withColumn("is_current", valid_to.isNull())
    )


def state_as_of(
    log: DataFrame, key: str, as_of: datetime, columns: Sequence[str]
) -> DataFrame:
    """Return each row's source state at `as_of` and the state ingested by then (`known_...`)."""

    def is_within_cutoff(timestamp_col: str) -> Column:
        return ~is_change() | (F.col(timestamp_col) <= timestamp_ntz_lit(as_of))

    row = F.when(is_live(), F.struct(*map(quoted, columns)))
    position = F.struct(*log_order())
    actual, known = F.col("actual"), F.col("known")
    presence = F.when(known.isNull(), "true_only").when(actual.isNull(), "known_only")
    return (
        log.where(is_within_cutoff("updated"))
        .groupBy(quoted(key))
        .agg(
            F.max_by(row, position).alias("actual"),
            F.max_by(row, F.when(is_within_cutoff("landed_at"), position)).alias(
                "known"
            ),
        )
        .where(actual.isNotNull() | known.isNotNull())
        .select(
            quoted(key),
            "actual.*",
            *(known[name].alias(f"known_{name}") for name in columns),
            presence.otherwise("both").alias("presence"),
        )
    )


def end_of_day_spans(
    log: DataFrame, key: str, start_date: date, end_date: date
) -> DataFrame:
    """Return end-of-day row versions in the date range, valid from `from_day` through `to_day`."""
    from_day = F.greatest(F.when(is_change(), F.to_date("updated")), F.lit(start_date))
    dated_df = log.withColumn("from_day", from_day).where(F.col("from_day") <= end_date)
    # With one row per key and day, window partition size is bounded by the number of days.
    next_day = F.lead("from_day").over(
        Window.partitionBy(quoted(key)).orderBy("from_day")
    )
    return (
        latest_per_key(dated_df, [key, "from_day"], log_order())
        .withColumn("to_day", F.coalesce(F.date_sub(next_day, 1), F.lit(end_date)))
        .where(is_live())
    )


def column_changes(log: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per change and modified column, with the old and new values as strings."""
    before = F.col("_before")

    def diff_column(name: str) -> Column:
        old = before[name]
        new = column(name)
        data_type = log.schema[name].dataType
        entry = F.struct(
            F.lit(name).alias("column_name"),
            as_text(old, data_type).alias("old_value"),
            as_text(new, data_type).alias("new_value"),
        )
        return F.when(~F.equal_null(old, new), entry)

    row_image = F.when(is_live(), F.struct(*map(quoted, columns)))
    return (
        with_lag(
            select_log_columns(log, key, columns),
            [key],
            log_order(),
            row_image,
            "_before",
        )
        .where(is_live() & before.isNotNull())
        .select(
            "change_id",
            quoted(key),
            "updated",
            F.inline(F.array(*map(diff_column, columns))),
        )
        .where(F.isnotnull("column_name"))
        .select(
            "change_id", "column_name", quoted(key), "updated", "old_value", "new_value"
        )
    )


def find_apply_conflicts(log: DataFrame, key: str) -> DataFrame:
    """Find inserts of existing rows, and updates or deletes of missing rows."""
    op = F.col("op")
    state = F.struct(is_live().alias("present"), "change_id")
    conflict = (
        F.when(F.col("_before.present"), F.when(op == "I", "duplicate_insert"))
        .when(op == "U", "missing_on_update")
        .when(op == "D", "missing_on_delete")
    )
    return (
        with_lag(select_log_columns(log, key), [key], log_order(), state, "_before")
        .where(conflict.isNotNull())
        .select(
            "change_id",
            quoted(key),
            "updated",
            conflict.alias("conflict"),
            F.when(op == "D", "IGNORE_RECORD").otherwise("LOG_ERROR").alias("policy"),
            F.col("_before.change_id").alias("previous_change_id"),
        )
    )


def merge_outcomes(
    replica: DataFrame, changes: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Compute daily metrics for merging `changes` into `replica`, batched by ingestion date.

    `replica` holds the latest log row for each key. All days are computed in one pass using each
    key's latest change per day, so window partition size is bounded by the number of days.
    """
    dated_df = changes.withColumn("batch_day", F.to_date("landed_at"))
    latest_df = latest_per_key(
        select_log_columns(dated_df, key, [amount_col, "batch_day"]),
        [key, "batch_day"],
        log_order(),
    )
    state = F.struct(
        F.struct(*log_order()).alias("position"),
        is_live().alias("live"),
        zero_if_null(F.when(is_live(), column(amount_col))).alias("amount"),
    )
    key_window = Window.partitionBy(quoted(key)).orderBy("batch_day")
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old["position"] >= new["position"], "stale")
        .when(new["live"] & old["live"], "replaced")
        .when(new["live"], "inserted")
        .when(old["live"], "deleted")
        .otherwise("ignored")
    )
    amount_delta = new["amount"] - zero_if_null(old["amount"])
    # Replica rows have a null batch day, so they sort first and provide the initial totals.
    daily_df = (
        union_all([latest_df, select_log_columns(replica, key, [amount_col])])
        .select(quoted(key), "batch_day", state.alias("new"))
        .withColumn(
            "old",
            F.max(new).over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("outcome", outcome)
        .groupBy("batch_day")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in MERGE_OUTCOMES
            ),
            sum_if(F.col("outcome") != "stale", amount_delta).alias("moved"),
        )
    )
    # An unpartitioned window is safe here because only one row per day remains.
    running_window = Window.orderBy("batch_day")
    return daily_df.select(
        "batch_day",
        *MERGE_OUTCOMES,
        F.sum(F.col("inserted") - F.col("deleted"))
        .over(running_window)
        .alias("live_rows"),
        F.sum("moved").over(running_window).cast(MONEY).alias("live_amount"),
    ).where(F.isnotnull("batch_day"))
