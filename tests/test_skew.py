"""Tests that a salted join matches a regular join and distributes hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from lakeferry.operators.skew import salted_join
from tests.support import assert_rows, create_df, setting


@pytest.fixture
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id") % 500)
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, how):
    lookup_df = create_df(
        spark, "key int, value string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    expected = rows.join(lookup_df, "key", how).collect()
    assert_rows(salted_join(rows, lookup_df, ["key"], "id", how), expected)


def test_salted_join_distributes_hot_key_across_partitions_without_aqe(spark, rows):
    joined_df = salted_join(
        rows, spark.range(500).toDF("key").hint("merge"), ["key"], "id"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2
