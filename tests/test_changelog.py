"""Tests for the change log operators, using a dataset small enough to verify by hand."""

from datetime import date, datetime

import pytest

from lakeferry.jobs.current import Replica
from lakeferry.operators import changelog
from tests.support import assert_rows, create_df


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month, 12)


@pytest.fixture
def snapshot(spark):
    rows = [(1, 10, day(2)), (2, 20, day(2)), (3, 30, day(2))]
    return create_df(spark, "id int, amount int, updated timestamp_ntz", rows)


@pytest.fixture
def changes(spark):
    schema = """change_id int, op string, id int, amount int, updated timestamp_ntz,
        landed_at timestamp_ntz"""
    rows = [
        # Committed before row 1's snapshot timestamp, but still supersedes the snapshot.
        (1, "U", 1, None, day(1), day(3)),
        # Row 2 is deleted, then an older update arrives out of order.
        (2, "D", 2, 20, day(4), day(4)),
        (3, "U", 2, 21, day(3), day(6)),
        # Row 4 is updated without a prior insert and has two changes with the same timestamp.
        (4, "U", 4, 40, day(4), day(4)),
        (5, "I", 4, 41, day(4), day(4)),
        # Row 5 never existed.
        (6, "D", 5, 50, day(6), day(6)),
    ]
    return create_df(spark, schema, rows)


@pytest.fixture
def log(snapshot, changes):
    return changelog.build_change_log(snapshot, changes)


def test_current_rows(log):
    current = changelog.current_rows(log, "id")
    assert_rows(current.select("id", "amount"), [(1, None), (3, 30), (4, 41)])


def test_row_history(log):
    history = changelog.row_history(log, "id").select(
        "id", "amount", "valid_from", "valid_to"
    )
    expected = [
        (1, 10, None, day(1)),
        (1, None, day(1), None),
        (2, 20, None, day(3)),
        (2, 21, day(3), day(4)),
        (3, 30, None, None),
        (4, 41, day(4), None),
    ]
    assert_rows(history, expected)


def test_state_as_of_includes_late_arriving_changes(log):
    state = changelog.state_as_of(log, "id", day(3), ["amount"])
    assert_rows(
        state, [(1, None, None, "both"), (2, 21, 20, "both"), (3, 30, 30, "both")]
    )


def test_column_changes(log):
    audit_trail = changelog.column_changes(log, "id", ["amount"])
    expected = [(1, "10", None), (3, "20", "21"), (5, "40", "41")]
    assert_rows(audit_trail.select("change_id", "old_value", "new_value"), expected)


def test_conflicts(log):
    conflicts = changelog.find_apply_conflicts(log, "id").drop("id", "updated")
    expected = [
        (4, "missing_on_update", "LOG_ERROR", None),
        (5, "duplicate_insert", "LOG_ERROR", 4),
        (6, "missing_on_delete", "IGNORE_RECORD", None),
    ]
    assert_rows(conflicts, expected)


def test_incremental_merge_matches_bulk_merge(spark, tmp_path, snapshot, changes):
    # Date; inserted, replaced, deleted, ignored and stale key counts; live row count; total amount.
    expected_by_day = {
        3: (date(2024, 3, 3), 0, 1, 0, 0, 0, 3, 50),
        4: (date(2024, 3, 4), 1, 0, 1, 0, 0, 3, 71),
        6: (date(2024, 3, 6), 0, 0, 0, 1, 1, 3, 71),
    }
    daily_replica, bulk_replica = (
        Replica(spark, str(tmp_path / name), "id") for name in ("daily", "at_once")
    )
    daily_replica.seed(snapshot, changes)
    bulk_replica.seed(snapshot, changes)

    assert_rows(
        bulk_replica.merge_and_account(changes, "amount"), expected_by_day.values()
    )
    for day_of_month, expected in expected_by_day.items():
        batch = changes.where(f"day(landed_at) = {day_of_month}")
        assert_rows(daily_replica.merge_and_account(batch, "amount"), [expected])
    daily_replica.merge(changes.where("change_id = 3"))

    for replica in (daily_replica, bulk_replica):
        assert_rows(
            replica.live_rows().select("id", "amount"), [(1, None), (3, 30), (4, 41)]
        )
