"""Table naming conventions for the lake, warehouse and manifest, and table name filters."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName


def table_name(folder: ColumnOrName) -> Column:
    """Return the warehouse table name for a lake folder."""
    return F.upper(folder)


def loader_name(table: ColumnOrName) -> Column:
    """Return the loader name for a warehouse table."""
    return F.concat(table, F.lit("_PIPE"))


def manifest_name(folder: ColumnOrName) -> Column:
    """Return the name of a lake folder in the source manifest."""
    return F.lower(folder)


def sanitize_name(folder: ColumnOrName) -> Column:
    """Replace hyphens with underscores, for systems that don't allow hyphens in names."""
    return F.translate(folder, "-", "_")


def matches(name: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Check whether a name fully matches an include pattern whose only wildcard is % (any text)."""
    return F.like(name, F.regexp_replace(pattern, "[!_]", "!$0"), F.lit("!"))


def is_allowed(
    name: Column, deny_list: Iterable[str], ignore_case: bool = False
) -> Column:
    """Check whether a name is absent from a deny list."""
    if ignore_case:
        return ~F.lower(name).isin([denied.lower() for denied in deny_list])
    return ~name.isin(list(deny_list))
