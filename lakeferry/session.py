"""SparkSession helpers and the library's default Spark configuration."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, so split the generated code for wide projections.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site for every expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. On a cluster, let spark-submit set `master`."""
    builder = SparkSession.builder.appName("lakeferry").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large shuffle in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def with_session_conf(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return `df` in a new session with one config override, so other threads are unaffected."""
    spark = df.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    for setting in (
        spark.conf.getAll | {key: value}
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(*setting)
    df.createGlobalTempView(view)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
