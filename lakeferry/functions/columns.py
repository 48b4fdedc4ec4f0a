"""General-purpose helpers for column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote an identifier with backticks, so dots aren't parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain special characters."""
    return F.col(quoted(name))


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique, ignoring case: `Email` after `email` becomes `Email_`."""
    seen = {"", *map(str.lower, taken)}
    unique_names = []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false, so it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match `condition`, defaulting to 0."""
    return zero_if_null(F.sum(F.when(condition, zero_if_null(value))))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum monetary amounts to two decimal places, defaulting to 0."""
    return zero_if_null(F.sum(amount)).cast(MONEY)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down. Unlike `/`, this is exact beyond 2^53."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `expr` once and pass the result to `func` for reuse."""
    return F.get(F.transform(F.array(expr), func), 0)


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive `expr` for `withColumn`, so Spark won't inline it into later filters.

    Predicate pushdown inlines a projection's expressions, so a parse would be re-evaluated for
    each filter on its result. Filters on a generator's output are never pushed down.
    """
    return F.explode(F.array(expr))
