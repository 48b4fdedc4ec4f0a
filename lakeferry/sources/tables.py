"""Readers for a folder of tables, each a Parquet file or folder named NAME.parquet."""

from posixpath import split

from pyspark.sql import DataFrame, SparkSession

from lakeferry.schemas import SCHEMAS
from lakeferry.sinks.files import get_file_system, unglobbed

# A file stream skips files over `maxFileAge` older than its newest, but late files must still load.
UNLIMITED_FILE_AGE = "36500d"


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet data from a folder, recursively, or from a single file."""
    reader = spark.readStream.schema(schema).options(maxFileAge=UNLIMITED_FILE_AGE)
    # The file source rejects a file path or a missing folder, but accepts a glob for either.
    parent, name = split(get_file_system(spark, path).qualified(path))
    return reader.parquet(
        f"{unglobbed(parent)}/{{{unglobbed(name)}}}", recursiveFileLookup=True
    )


class Tables:
    """Reads tables by name, applying the declared schema if there is one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(unglobbed(self.path(name)))

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])
