import random

import pytest

from lakeferry.llm import steps
from tests.llm.texts import has_python_operator
from tests.support import setting


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce parallelism to launch fewer tasks while keeping test data in multiple partitions."""
    with setting(spark, "spark.sql.leafNodeDefaultParallelism", "3"):
        yield


@pytest.fixture
def native_steps(monkeypatch):
    """Fail the test if a materialized step requires Python on the executors."""
    materialize = steps.materialize

    def checked_materialize(df):
        assert not has_python_operator(df)
        return materialize(df)

    monkeypatch.setattr(steps, "materialize", checked_materialize)
