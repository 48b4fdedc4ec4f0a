"""Shared helpers for running Arrow UDFs on text and materializing intermediate results."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName
from lakeferry.sinks.scratch import materialize

# Process texts in chunks of about this size to keep working memory independent of the batch size.
_CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def text_or_empty(text: ColumnOrName) -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key() -> Column:
    """Build a document's join key. The text hash distinguishes texts that share an id."""
    return F.struct(F.col("doc_id"), F.hash("text").alias("version"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `key` and `text` up front, so the key isn't rehashed for each exploded row."""
    return docs.select(row_key().alias("key"), "text")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Nest each row of `docs` in a `doc` struct and left join `results` on `key`.

    Results grow with the corpus, so they are never broadcast and the plan is the same at any size.
    """
    nested_docs = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return nested_docs.join(results.hint("merge"), "key", "left")


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns]
            for rows in _iter_chunk_slices(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    udf = F.arrow_udf(apply, return_type)
    return lambda text, *extra_columns: udf(text_or_empty(text), *extra_columns)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map chunks of rows with a `text` column to any number of rows, such as partial counts."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in _iter_chunk_slices(batch["text"])
            )

    return df.withColumn("text", text_or_empty("text")).mapInArrow(apply, schema)


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about `_CHUNK_BYTES` each, without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // _CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
