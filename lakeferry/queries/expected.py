"""DuckDB reference SQL that defines each query's expected result independently of the Spark code.

The files in `sql/` are named after their queries and read the tables as views of the same names.
`{{name}}` expands to the common table expressions in `sql/shared/name.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def expected_sql(query_name: str) -> str:
    """Return a query's reference SQL with all includes expanded."""
    return _expand_includes(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def has_expected_sql(query_name: str) -> bool:
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(
            (_SQL_DIR / "shared" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", resolve_include, sql)
