"""Salted joins that stay parallel when one side is skewed on the join key.

Each hot key is split into salt buckets in proportion to its row count, and the other side's rows
for that key are replicated once per bucket. Sampling only determines the bucket counts: the result
equals that of a regular join, regardless of the sample or session settings.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.session import shuffle_task_count

_MAX_SALT_BUCKETS = 8192
_SALT_BUCKETS_PER_TASK = 2
_SAMPLES_PER_SALT_BUCKET = 64


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys in `left` by hashing `salt_by`.

    The keys of `left` are scanned twice before the join. If `left` is expensive to compute, pass
    a materialized DataFrame with a similar key distribution as `keys_like`.
    """
    salter = KeySalter(left if keys_like is None else keys_like, keys)
    return salter.join(left, right, salt_by, how)


class KeySalter:
    """Detects a DataFrame's hot keys once, for reuse across salted joins."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in keys)
        )
        self._keys = keys
        self._pieces = _salt_bucket_counts(df, key_hash)

    def join(
        self, left: DataFrame, right: DataFrame, salt_by: str, how: str
    ) -> DataFrame:
        salted = left.withColumn("_piece", F.pmod(F.hash(salt_by), self._pieces))
        replicated = right.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), self._pieces - 1))
        )
        return salted.join(replicated, [*self._keys, "_piece"], how).drop("_piece")


def _salt_bucket_counts(df: DataFrame, key_hash: Column) -> Column:
    """Return the salt bucket count for a row's key: a power of two if it is hot, otherwise 1."""
    buckets = min(
        _SALT_BUCKETS_PER_TASK * shuffle_task_count(df.sparkSession), _MAX_SALT_BUCKETS
    )
    fraction = min(1.0, buckets * _SAMPLES_PER_SALT_BUCKET / max(df.count(), 1))
    sample_df = df.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    # Safe to collect: each hot key fills a bucket, so there are at most about _MAX_SALT_BUCKETS.
    hot_keys = (
        sample_df.groupBy("key_hash")
        .count()
        .where(F.col("count") > _SAMPLES_PER_SALT_BUCKET)
        .collect()
    )
    keys_by_bucket_count = defaultdict(list)
    for key, samples in hot_keys:
        keys_by_bucket_count[
            1 << (samples // _SAMPLES_PER_SALT_BUCKET).bit_length()
        ].append(key)
    cases = [
        F.when(key_hash.isin(keys), count)
        for count, keys in keys_by_bucket_count.items()
    ]
    return F.coalesce(*cases, F.lit(1))
