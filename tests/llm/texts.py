"""Synthetic words and documents for testing the training-data operators."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import Rows, create_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = ("key", "doc", "size", "score", "count", "place", "_piece", "a.b")
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow", "ExistingRDD")


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with no hexadecimal digits. Duplicates are very unlikely."""
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyzéñ", k=7)) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_words(rng: random.Random, words: list[str], indices) -> list[str]:
    """Return a copy of `words` with random replacements at `indices`."""
    result = list(words)
    for index in indices:
        result[index] = random_text(rng, 1)
    return result


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_operator(df: DataFrame) -> bool:
    plan = get_physical_plan(df)
    return any(operator in plan for operator in PYTHON_OPERATORS)
