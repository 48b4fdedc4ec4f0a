"""Tests comparing sliced window functions with a Python reference on data with a hot key."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from lakeferry.operators.ordered import (
    with_lead,
    with_lag,
    with_row_number,
    with_running_sum,
)
from tests.support import NOW, assert_rows, create_df, setting

SCHEMA = "key string, at timestamp_ntz, id int, amount int"
ORDER_COLUMNS = ["at", "id"]


@pytest.fixture(params=["whole keys", "sliced keys"])
def rows(request):
    if request.param == "sliced keys":
        request.getfixturevalue("tiny_slices")
    rng = random.Random(1)
    return [
        (
            rng.choices(["hot", None, f"rare{row_id % 40}"], [6, 2, 2])[0],
            NOW + timedelta(microseconds=rng.randrange(50)),
            row_id,
            rng.choice([None, -3, 5, 11]),
        )
        for row_id in range(600)
    ]


def sort_and_group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1], row[2]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def test_lag(spark, rows):
    result = with_lag(
        create_df(spark, SCHEMA, rows),
        ["key"],
        ORDER_COLUMNS,
        F.col("amount"),
        "before",
    )
    expected = [
        (*row, previous_amount)
        for group in sort_and_group_by_key(rows)
        for row, previous_amount in zip(group, [None] + [row[3] for row in group])
    ]
    assert_rows(result, expected)


def test_lead(spark, rows):
    result = with_lead(
        create_df(spark, SCHEMA, rows), ["key"], ORDER_COLUMNS, F.col("amount"), "after"
    )
    expected = [
        (*row, next_amount)
        for group in sort_and_group_by_key(rows)
        for row, next_amount in zip(group, [row[3] for row in group[1:]] + [None])
    ]
    assert_rows(result, expected)


def test_running_sum(spark, rows):
    result = with_running_sum(
        create_df(spark, SCHEMA, rows), ["key"], ORDER_COLUMNS, F.col("amount"), "sum"
    )
    expected = [
        (*row, total)
        for group in sort_and_group_by_key(rows)
        for row, total in zip(group, accumulate(row[3] or 0 for row in group))
    ]
    assert_rows(result, expected)


def test_row_number_descending(spark, rows):
    result = with_row_number(
        create_df(spark, SCHEMA, rows),
        ["key"],
        ORDER_COLUMNS,
        "number",
        descending=True,
    )
    expected = [
        (*row, row_number)
        for group in sort_and_group_by_key(rows)
        for row_number, row in enumerate(reversed(group), 1)
    ]
    assert_rows(result, expected)


@pytest.mark.usefixtures("tiny_slices")
def test_hot_key_is_distributed_across_partitions(spark):
    row_count = 20_000
    skewed_df = spark.range(row_count).withColumn("key", F.lit("hot"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = with_row_number(skewed_df, ["key"], ["id"], "number")
        correct_df = numbered_df.where(F.col("number") == F.col("id") + 1)
        partition_sizes = [
            row["count"]
            for row in correct_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < row_count / 3
