"""Tests for approximate and ML queries, validated against exact values computed in Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from lakeferry.queries import lake, monitoring
from tests.support import NOW, ago, write_parquet

FILES = {
    1: "lake/big/1.parquet",
    2: "lake/Big/1.parquet",
    3: "lake/big/nested/1.parquet",
}
FOLDERS = {1: "big", 2: "Big"}


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


@pytest.fixture
def lake_rows(spark, tmp_path):
    """Write the lake tables and return their rows, excluding the nested and unlisted files."""
    rng = random.Random(5)
    rows = [
        {
            "file_id": rng.choices([1, 2, 3, 4], [96, 2, 1, 1])[0],
            "row_no": row_no,
            "op": rng.choice([None, "I", "U", "D"]),
            "updated": ago(
                days=rng.choice([0, 1, 2, 6, 7, 8, 20]), microseconds=row_no % 2
            ),
            "id": rng.randrange(-5, 15_000),
            "cells": [
                (
                    "many",
                    rng.choice([None, "", f"é{rng.randrange(10**6)}", f"{row_no}"]),
                ),
                ("Many", ""),
                ("never filled", None),
            ][: rng.randrange(4)],
        }
        for row_no in range(30_000)
    ]
    write_parquet(tmp_path / "lake_files.parquet", "lake_files", FILES.items())
    write_parquet(tmp_path / "lake_rows.parquet", "lake_rows", rows)
    return [
        row | {"folder": FOLDERS[row["file_id"]]}
        for row in rows
        if row["file_id"] in FOLDERS
    ]


def test_approx_column_profile(spark, tmp_path, lake_rows):
    values_by_column = defaultdict(list)
    for row in lake_rows:
        for name, value in row["cells"]:
            values_by_column[row["folder"], name].append(value)

    profile = {
        row[:2]: row
        for row in lake.approx_column_profile(spark, str(tmp_path)).collect()
    }
    assert profile.keys() == values_by_column.keys()
    for column, values in values_by_column.items():
        non_null = [value for value in values if value is not None]
        max_bytes = max((len(value.encode()) for value in non_null), default=None)
        assert profile[column][2:6] == (
            len(values),
            values.count(None),
            values.count(""),
            max_bytes,
        )
        assert is_close(profile[column].distinct_estimate, len(set(non_null)))


def test_rolling_changed_keys(spark, tmp_path, lake_rows):
    changed_ids = defaultdict(list)
    for row in lake_rows:
        if row["op"]:
            changed_ids[row["folder"], row["updated"].date()].append(row["id"])

    actual = {
        row[:2]: row
        for row in lake.rolling_changed_keys(spark, str(tmp_path)).collect()
    }
    assert actual.keys() == changed_ids.keys()
    for (folder, day), row in actual.items():
        daily_ids = [
            changed_ids.get((folder, day - timedelta(offset)), [])
            for offset in range(7)
        ]
        assert row.changes == len(daily_ids[0])
        assert is_close(row.day_keys, len(set(daily_ids[0])))
        assert is_close(row.week_keys, len(set().union(*daily_ids)))


def test_replication_lag_quantiles(spark, tmp_path):
    rng = random.Random(6)
    lag_seconds = {
        NOW: [rng.paretovariate(0.8) * 60 - 90 for _ in range(30_000)],
        ago(microseconds=1): [-0.5],
        ago(days=2): [7.0] * 99 + [1e6],
    }
    daily_lags = {
        ts: [timedelta(seconds=lag) for lag in lags] for ts, lags in lag_seconds.items()
    }
    rows = [
        {"landed_at": ts, "updated": ts - lag}
        for ts, lags in daily_lags.items()
        for lag in lags
    ]
    write_parquet(tmp_path / "workorder_changes.parquet", "workorder_changes", rows)

    result = monitoring.replication_lag_quantiles(spark, str(tmp_path))
    actual = {row.landed_day: row for row in result.collect()}
    assert len(actual) == len(daily_lags)
    for ts, lags in daily_lags.items():
        row, ranked = actual[ts.date()], sorted(
            lag // timedelta(seconds=1) for lag in lags
        )
        assert (row.changes, row.max_lag) == (len(ranked), ranked[-1])
        for quantile, estimate in {
            0.5: row.p50_lag,
            0.95: row.p95_lag,
            0.99: row.p99_lag,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * len(ranked)), 1)
            assert (
                estimate
                in ranked[min_rank - 1 : math.ceil((quantile + 0.005) * len(ranked))]
            )


class TestFailureModel:
    SPLIT = datetime(2024, 3, 1)

    @pytest.fixture
    def calls(self):
        """Generate API calls with higher failure rates for retries, bursts and one entity."""
        rng, calls = random.Random(7), []
        for run_id in range(80):
            ts, entity, send_times = (
                self.SPLIT + timedelta(hours=run_id - 50),
                f"entity{run_id % 3}",
                [],
            )
            interval = rng.choice([0.1, 1.0])
            for _ in range(100):
                ts += timedelta(seconds=rng.choice([0, interval, interval]))
                send_times.append(ts)
            for ts in send_times:
                is_retry = rng.random() < 0.2
                is_burst = (
                    sum(ts - timedelta(seconds=5) < other <= ts for other in send_times)
                    > 10
                )
                failure_rate = (
                    0.02 + 0.3 * is_retry + 0.3 * is_burst + 0.2 * (entity == "entity0")
                )
                status = rng.choice([None, 429]) if rng.random() < failure_rate else 200
                calls.append(
                    {
                        "response_id": len(calls),
                        "run_id": run_id,
                        "entity": "never trained on" if run_id == 79 else entity,
                        "attempt": int(is_retry),
                        "requested_at": ts,
                        "http_status": status,
                        "flags": (is_retry, is_burst),
                    }
                )
        return calls

    @staticmethod
    def scores(spark, data_dir, calls):
        write_parquet(
            data_dir / "api_responses.parquet", "api_responses", calls + calls[::10]
        )
        rows = monitoring.api_failure_model(spark, str(data_dir)).collect()
        assert len({row.response_id for row in rows}) == len(rows)
        return {row.response_id: row for row in rows}

    def test_beats_retry_and_burst_baseline_on_holdout(self, spark, tmp_path, calls):
        holdout = [call for call in calls if call["requested_at"] >= self.SPLIT]
        train_counts = Counter(
            (c["flags"], c["http_status"] != 200) for c in calls[: -len(holdout)]
        )
        scores = self.scores(spark, tmp_path, calls)
        assert scores.keys() == {call["response_id"] for call in holdout}

        model_loss = baseline_loss = 0.0
        for call in holdout:
            _, failed, probability = scores[call["response_id"]]
            assert failed == (call["http_status"] != 200) and 0 < probability < 1
            model_loss -= math.log(probability if failed else 1 - probability)
            group_size = (
                train_counts[call["flags"], True] + train_counts[call["flags"], False]
            )
            baseline_loss -= math.log(
                (train_counts[call["flags"], failed] + 1) / (group_size + 2)
            )
        assert model_loss < baseline_loss

    def test_does_not_leak_holdout_labels(self, spark, tmp_path, calls):
        relabeled = [
            c | {"http_status": 500} if c["requested_at"] >= self.SPLIT else c
            for c in calls
        ]
        before = self.scores(spark, tmp_path / "one", calls)
        after = self.scores(spark, tmp_path / "other", relabeled)
        assert all(
            before[key].failure_probability == after[key].failure_probability
            for key in before
        )

    def test_predicts_one_half_without_training_data(self, spark, tmp_path, calls):
        scores = self.scores(spark, tmp_path, calls[-3:])
        assert [row.failure_probability for row in scores.values()] == [0.5] * 3
