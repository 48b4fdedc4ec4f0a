"""Predict which REST calls are likely to fail, using features available at request time.

The model is a lookup table of failure rates. The coarse level groups by whether a call is a retry
and whether its run exceeds the rate limit. The fine level adds the entity and is smoothed towards
the coarse rate for small samples. Training is a single aggregation regardless of data size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.calls import compute_request_loads, succeeded
from lakeferry.settings import RATE_LIMIT
from lakeferry.sinks.scratch import materialize
from lakeferry.sinks.table import Table

_COARSE_FEATURES = ["is_retry", "is_crowded"]
_FINE_FEATURES = [*_COARSE_FEATURES, "entity"]
# Prior strength: at this many calls, an entity's observed rate and the coarse rate have equal weight.
_PRIOR_CALLS = 200


def call_features(responses: DataFrame) -> DataFrame:
    """Return one row per distinct call with `requested_at`, the features and the `failed` label."""
    join_keys = ["run_id", "requested_at"]
    projected_df = responses.select(
        "response_id", *join_keys, "entity", "attempt", "http_status"
    )
    calls = materialize(projected_df.distinct())
    features = calls.join(compute_request_loads(calls), join_keys).select(
        "response_id",
        "requested_at",
        "entity",
        (F.col("attempt") > 0).alias("is_retry"),
        (F.col("load") > RATE_LIMIT).alias("is_crowded"),
        (~succeeded()).alias("failed"),
    )
    return materialize(features)


def train(calls: DataFrame, model: Table) -> None:
    """Fit failure rates to the output of `call_features` and write them to `model`."""
    counts = calls.groupBy(*_FINE_FEATURES).agg(
        F.count("*").alias("calls"), F.count_if("failed").alias("failures")
    )
    coarse_window = Window.partitionBy(*_COARSE_FEATURES)
    # Laplace (add-one) smoothing keeps every rate strictly between 0 and 1.
    coarse_rate = (F.sum("failures").over(coarse_window) + 1) / (
        F.sum("calls").over(coarse_window) + 2
    )
    fine_rate = (F.col("failures") + coarse_rate * _PRIOR_CALLS) / (
        F.col("calls") + _PRIOR_CALLS
    )
    model.replace(
        counts.select(
            *_FINE_FEATURES,
            coarse_rate.alias("coarse_rate"),
            fine_rate.alias("fine_rate")
        )
    )


def score(calls: DataFrame, model: Table) -> DataFrame:
    """Add `failure_probability` from the stored model, defaulting to 0.5 when no rate matches."""
    rates = model.read()
    # Safe to broadcast: two boolean features give at most four rows.
    coarse_rates = F.broadcast(
        rates.select(*_COARSE_FEATURES, "coarse_rate").distinct()
    )
    probability = F.coalesce("fine_rate", "coarse_rate", F.lit(0.5))
    return (
        calls.join(rates.drop("coarse_rate"), _FINE_FEATURES, "left")
        .join(coarse_rates, _COARSE_FEATURES, "left")
        .select(*calls.columns, probability.alias("failure_probability"))
    )
