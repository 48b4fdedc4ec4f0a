"""Spark catalog views that expose the current version of each raw table to plain SQL.

Each version is registered as an external Parquet table over its data folders, behind a view named
after the raw table. Views are replaced atomically and are read-only, and no session keeps a stale
cached file listing after a replacement. This module never modifies data files.
"""

import re
from collections import defaultdict
from hashlib import sha256
from posixpath import split

from pyspark.sql import SparkSession

from lakeferry.functions.columns import quoted
from lakeferry.sinks.files import get_file_system, unglobbed
from lakeferry.sinks.table import Table, Version


def catalog_identifier(table_name: str) -> str:
    """Lowercase a table name. If it isn't catalog-safe, also sanitize it and append a hash."""
    if re.fullmatch("[A-Z0-9_]+", table_name):
        return table_name.lower()
    return f"{re.sub('[^a-z0-9]', '_', table_name.lower())}_{_digest(table_name)}"


class ViewCatalog:
    """Manages the views in `database` and their backing tables in `DATABASE_versions`."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        if not re.fullmatch("[a-z][a-z0-9_]*", database):
            raise ValueError(
                f"{database!r} must consist of small letters, digits and underscores"
            )
        self._spark = spark
        self.database = database
        self._versions = f"{database}_versions"
        get_file_system(spark, root).make_folder(folder := f"{root}/{database}")
        for name in (self.database, self._versions):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :folder",
                {"folder": folder},
            )

    def of(self, table_name: str) -> str:
        """Return the table's qualified view name for use in SQL."""
        return f"{self.database}.{quoted(catalog_identifier(table_name))}"

    def point(self, table_name: str, table: Table) -> None:
        """Point the view at the table's current version. Idempotent."""
        sql = self._spark.sql
        view = self.of(table_name)
        version = table.version()
        prefix = f"{catalog_identifier(table_name)}_{_digest(table.path)}"
        version_name = f"{prefix}_v{version.number}"
        if not self._shows(view, version_name):
            query = self._register(version_name, table.folders(version), version)
            sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{version_name}' AS {query}")
            for row in sql(
                f"SHOW TABLES IN {self._versions} LIKE '{prefix}_v*'"
            ).collect():
                if not row.tableName.startswith(f"{version_name}_"):
                    sql(f"DROP TABLE IF EXISTS {self._versions}.{row.tableName}")
        if catalog_identifier(table_name) != table_name.lower():
            # Temp views can have any name, such as one with a hyphen.
            sql(
                f"CREATE OR REPLACE TEMP VIEW {quoted(table_name.lower())} AS TABLE {view}"
            )

    def _shows(self, view: str, version_name: str) -> bool:
        catalog = self._spark.catalog
        return (
            catalog.tableExists(view)
            and catalog.getTable(view).description == version_name
        )

    def _register(self, version_name: str, folders: list[str], version: Version) -> str:
        """Register one external table per parent folder and return a query that unions them."""
        names_by_parent = defaultdict(list)
        for parent, name in map(split, map(unglobbed, folders)):
            names_by_parent[parent].append(name)
        queries = []
        for index, (parent, names) in enumerate(names_by_parent.items()):
            name = f"{self._versions}.{version_name}_{index}"
            if not self._spark.catalog.tableExists(name):
                pattern = f"{parent}/{{{','.join(names)}}}"
                self._spark.catalog.createTable(
                    name, pattern, "parquet", version.schema
                )
            queries.append(f"SELECT * FROM {name}")
        nulls = (
            f"NULL::{f.dataType.simpleString()} AS {quoted(f.name)}"
            for f in version.schema
        )
        return " UNION ALL ".join(queries) or f"SELECT {', '.join(nulls)} LIMIT 0"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:6]
