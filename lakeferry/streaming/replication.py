"""Streaming CDC jobs that write a source table's changes to the lake, a replica or running totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.columns import money_sum, quoted
from lakeferry.functions.text import fingerprint
from lakeferry.jobs.current import SNAPSHOT_BATCH, Replica
from lakeferry.operators.changelog import is_live, select_log_columns
from lakeferry.schemas import WORKORDER_KEY
from lakeferry.settings import STATE_BUCKETS
from lakeferry.sinks.folder import REPLICATION, LakeFolder
from lakeferry.sinks.large_values import LargeValues
from lakeferry.sinks.scratch import materialize
from lakeferry.sinks.table import Batch, MergedTable, Table
from lakeferry.streaming.runner import append_unseen, run_batches, stream_name

# Columns that differ between a change event and its replay.
_DELIVERY_METADATA_COLUMNS = ("change_id", "landed_at")


def replicate_table(
    snapshot: DataFrame,
    changes: DataFrame,
    folder: LakeFolder,
    checkpoint: str,
    large_values: LargeValues | None = None,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Overwrite a lake folder with a table snapshot, then append each change as it arrives.

    Changes are not merged, and values are only truncated if `large_values` requires it. Restarting
    from the same checkpoint does not duplicate the snapshot or any change. The stream has a fixed
    schema; for change files with schema drift, see `jobs.replication`.
    """

    def limit_large_values(df: DataFrame, batch: Batch) -> list[DataFrame]:
        return large_values.cut([df], batch) if large_values else [df]

    def append_batch(df: DataFrame, batch: Batch) -> None:
        folder.publish(limit_large_values(df, batch), REPLICATION, batch)

    snapshot_batch = Batch(stream_name(folder.spark, checkpoint), -1)
    folder.replace(
        limit_large_values(snapshot, snapshot_batch), REPLICATION, snapshot_batch
    )
    return run_batches(changes, checkpoint, append_batch, trigger_interval)


def deduplicate_changes(
    changes: DataFrame,
    output: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each distinct change once with its `fingerprint`, dropping arbitrarily late replays."""
    payload_df = changes.drop(*_DELIVERY_METADATA_COLUMNS)
    digest = F.unhex(fingerprint(*map(quoted, payload_df.columns)))

    def append_batch(df: DataFrame, batch: Batch) -> None:
        fingerprinted_df = df.distinct().withColumn("fingerprint", digest)
        append_unseen(output, fingerprinted_df, "fingerprint", "updated", batch)

    return run_batches(payload_df, checkpoint, append_batch, trigger_interval)


def apply_change_stream(
    snapshot: DataFrame,
    changes: DataFrame,
    replica: Replica,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Merge changes into a replica. Late changes are always accepted but never overwrite newer ones."""
    replica.seed(snapshot, changes)
    return run_batches(changes, checkpoint, replica.merge, trigger_interval)


class AccountTotals:
    """Work order counts and amounts per account, updated incrementally from the change stream.

    Changes carry no before image, so a replica of the required columns tracks each work order's
    contribution. For each affected work order, a batch retracts the old contribution and adds the new.
    """

    _COLUMNS = ("account_id", "amount", "billable")

    def __init__(
        self, spark: SparkSession, root: str, num_buckets: int = STATE_BUCKETS
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._replica = Replica(spark, f"{root}/workorders", WORKORDER_KEY, num_buckets)
        self._totals = MergedTable(spark, f"{root}/totals", self._add_up)

    def follow(
        self,
        snapshot: DataFrame,
        changes: DataFrame,
        trigger_interval: timedelta | None = None,
    ) -> StreamingQuery:
        changes = select_log_columns(changes, WORKORDER_KEY, self._COLUMNS)
        self._replica.seed(
            snapshot.select(WORKORDER_KEY, "updated", *self._COLUMNS), changes
        )
        self._totals.merge(self._counted(self._replica.read(), 1), SNAPSHOT_BATCH)
        return run_batches(changes, self._checkpoint, self._apply, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current totals, excluding accounts with no remaining work orders."""
        return self._totals.read().where(F.col("workorders") > 0)

    def _apply(self, changes: DataFrame, batch: Batch) -> None:
        latest_df = materialize(self._replica.combine(changes))
        before_df = materialize(self._replica.lookup(latest_df.select(WORKORDER_KEY)))
        after_df = self._replica.combine(before_df.unionByName(latest_df))
        # Merge totals first, so a batch retried after an interruption still reads the same `before_df`.
        self._totals.merge(
            self._counted(after_df, 1).union(self._counted(before_df, -1)), batch
        )
        self._replica.merge(latest_df, batch)

    @staticmethod
    def _counted(df: DataFrame, sign: int) -> DataFrame:
        signed_amount = F.col("amount") * sign
        return df.where(is_live()).select(
            "account_id",
            F.lit(sign).alias("workorders"),
            signed_amount.alias("total_amount"),
            F.when(F.col("billable"), signed_amount).alias("billable_amount"),
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("account_id").agg(
            F.sum("workorders").alias("workorders"),
            money_sum("total_amount").alias("total_amount"),
            money_sum("billable_amount").alias("billable_amount"),
        )
