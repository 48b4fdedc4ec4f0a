"""Streaming platform monitors. `follow` starts a monitor's query; `read` returns its current metrics.

The monitors use no watermarks, because late rows must not be dropped. Their results don't depend
on micro-batch boundaries, input order or restarts.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions.clock import HOUR, MILLISECOND, SECOND, elapsed, period_start
from lakeferry.functions.columns import zero_if_null
from lakeferry.operators.calls import succeeded, is_throttled
from lakeferry.operators.frames import union_all
from lakeferry.plans.lake import data_files
from lakeferry.plans.loads import was_loaded
from lakeferry.settings import SETTLE_TIME, STATE_BUCKETS
from lakeferry.sinks.scratch import materialize
from lakeferry.sinks.table import Batch, MergedTable, Table, bucket_partitioning
from lakeferry.streaming.runner import append_unseen, run_batches


class ChangeCounts:
    """Counts inserts, updates, deletes and late rows per hour of commit time."""

    def __init__(self, spark: SparkSession, root: str, late_after: timedelta = HOUR):
        self._checkpoint = f"{root}/checkpoint"
        self._hours = MergedTable(spark, f"{root}/hours", self._newest)
        self._late_after = late_after

    def follow(
        self, changes: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Aggregate changes with one state row per hour, upserting an hour whenever it changes."""
        op = F.col("op")
        updated = F.col("updated")
        landed_at = F.col("landed_at")
        hourly_counts = changes.groupBy(
            period_start(updated, HOUR).alias("hour_start")
        ).agg(
            F.count_if(op == "I").alias("inserts"),
            F.count_if(op == "U").alias("updates"),
            F.count_if(op == "D").alias("deletes"),
            F.count_if(landed_at > updated + self._late_after).alias("late_rows"),
            F.max(elapsed(updated, landed_at, SECOND)).alias("max_delay_seconds"),
        )

        # Merge replayed batches too, because Spark only commits state if the batch is consumed.
        def upsert_counts(batch_df: DataFrame, _batch: Batch) -> None:
            self._hours.merge(batch_df)

        return run_batches(
            hourly_counts, self._checkpoint, upsert_counts, every, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    @staticmethod
    def _newest(hourly_counts: DataFrame) -> DataFrame:
        """Return the latest metrics per hour. They never decrease, so the maximum is the latest."""
        metric_cols = hourly_counts.drop("hour_start").columns
        return hourly_counts.groupBy("hour_start").agg(
            *(F.max(name).alias(name) for name in metric_cols)
        )


class ErrorRates:
    """Counts API calls and failures per entity, in sliding windows of request time."""

    _WINDOW = ("entity", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        window_duration: timedelta = timedelta(minutes=10),
        slide_duration: timedelta = timedelta(minutes=5),
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._seen = Table(spark, f"{root}/calls")
        self._windows = MergedTable(spark, f"{root}/windows", self._add_up)
        self._durations = (
            f"{window_duration // SECOND} seconds",
            f"{slide_duration // SECOND} seconds",
        )

    def follow(
        self, responses: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        calls = responses.select("response_id", "entity", "requested_at", "http_status")
        return run_batches(calls, self._checkpoint, self._count, every)

    def read(self) -> DataFrame:
        return self._windows.read().withColumn(
            "failure_rate", F.col("failures") / F.col("calls")
        )

    def _count(self, calls: DataFrame, batch: Batch) -> None:
        new_calls = append_unseen(
            self._seen, calls.distinct(), "response_id", "requested_at", batch
        )
        counts = new_calls.withColumn(
            "window", F.window("requested_at", *self._durations)
        ).select(
            "entity",
            F.col("window.start").alias("window_start"),
            F.lit(1).alias("calls"),
            (~succeeded()).cast("int").alias("failures"),
            is_throttled().cast("int").alias("throttled"),
            F.isnull("http_status").cast("int").alias("connection_failures"),
        )
        self._windows.merge(counts, batch)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        metric_cols = counts.drop(*self._WINDOW).columns
        return counts.groupBy(*self._WINDOW).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )


class DeliveryBursts:
    """Sessionizes each entity's responses into bursts, with `settle_time` as the inactivity gap.

    Responses are pre-aggregated into time slots of length `settle_time`, so a slot never spans two
    bursts and an entity's slot count is bounded by elapsed time, regardless of volume. A session
    window would cause skew by shuffling all responses of the busiest entity to one task.
    """

    def __init__(
        self, spark: SparkSession, root: str, settle_time: timedelta = SETTLE_TIME
    ):
        self._checkpoint = f"{root}/checkpoint"
        self._seen = Table(spark, f"{root}/arrivals")
        self._slots = MergedTable(
            spark, f"{root}/slots", partial(self._add_up, by="slot")
        )
        self._settle_time = settle_time

    def follow(
        self, responses: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        body_bytes = zero_if_null(F.octet_length("body")).alias("body_bytes")
        arrivals = responses.select("response_id", "entity", "received_at", body_bytes)
        return run_batches(arrivals, self._checkpoint, self._add, every)

    def read(self) -> DataFrame:
        """Return one row per burst. A late-arriving response can merge two existing bursts."""
        entity_window = Window.partitionBy("entity").orderBy("slot")
        is_new_burst = (
            F.col("first_at") > F.lag("last_at").over(entity_window) + self._settle_time
        )
        sessionized = (
            self._slots.read()
            .withColumn("after_gap", is_new_burst)
            .withColumn("burst", F.count_if("after_gap").over(entity_window))
        )
        settled_at = (F.col("last_at") + self._settle_time).alias("settled_at")
        return self._add_up(sessionized, by="burst").select(
            "entity", "first_at", "last_at", settled_at, "responses", "body_bytes"
        )

    def _add(self, arrivals: DataFrame, batch: Batch) -> None:
        received_at = F.col("received_at")
        new_arrivals = append_unseen(
            self._seen, arrivals.distinct(), "response_id", "received_at", batch
        )
        slots = new_arrivals.select(
            "entity",
            period_start(received_at, self._settle_time).alias("slot"),
            received_at.alias("first_at"),
            received_at.alias("last_at"),
            F.lit(1).alias("responses"),
            "body_bytes",
        )
        self._slots.merge(slots, batch)

    @staticmethod
    def _add_up(intervals: DataFrame, by: str) -> DataFrame:
        return intervals.groupBy("entity", by).agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("responses").alias("responses"),
            F.sum("body_bytes").alias("body_bytes"),
        )


class FileLoadMatch:
    """Matches each new data file to its first load finished within `deadline`, or flags it overdue."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        deadline: timedelta = HOUR,
        num_buckets: int = STATE_BUCKETS,
    ):
        self._by_file = bucket_partitioning("file_id", num_buckets)
        self._checkpoint = f"{root}/checkpoint"
        self._early_loads = Table(spark, f"{root}/early_loads")
        self._matches = MergedTable(
            spark, f"{root}/matches", self._first_match, self._by_file
        )
        self._deadline = deadline

    def follow(
        self, listing: DataFrame, history: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Process both streams with one checkpoint. A load event may arrive before its file event."""
        files = data_files(listing).select("file_id", "folder", "modified_at")
        load = F.struct("finished_at", "load_id").alias("load")
        loads = history.where(was_loaded()).select("file_id", load)
        return run_batches(
            union_all([files, loads]), self._checkpoint, self._match, every
        )

    def read(self) -> DataFrame:
        wait_ms = elapsed(F.col("modified_at"), F.col("load.finished_at"), MILLISECOND)
        return self._matches.read().select(
            "file_id",
            "folder",
            "load.load_id",
            wait_ms.alias("wait_ms"),
            F.isnull("load").alias("overdue"),
        )

    def _match(self, events: DataFrame, batch: Batch) -> None:
        events = materialize(events.distinct())
        files = events.where(F.isnull("load")).drop("load")
        loads = events.where(F.isnotnull("load")).select("file_id", "load")
        if self._matches.exists():
            files = files.union(
                self._matches.lookup(loads.select("file_id")).drop("load")
            )
        unmatched_loads = loads.join(files, "file_id", "left_anti")
        self._early_loads.append(unmatched_loads, batch, partitioning=self._by_file)

        landed_at = F.col("modified_at")
        within_deadline = F.col("load.finished_at").between(
            landed_at, landed_at + self._deadline
        )
        candidates = files.join(
            loads.union(self._early_loads.read_near(events)), "file_id", "left"
        )
        self._matches.merge(
            candidates.withColumn("load", F.when(within_deadline, F.col("load"))), batch
        )
        self._early_loads.merge_small_parts(self._still_waiting)

    def _still_waiting(self, loads: DataFrame) -> DataFrame:
        """Keep only the buffered loads whose file event has not arrived yet."""
        return loads.join(self._matches.read_near(loads), "file_id", "left_anti")

    @staticmethod
    def _first_match(matches: DataFrame) -> DataFrame:
        return matches.groupBy("file_id", "folder", "modified_at").agg(
            F.min("load").alias("load")
        )
