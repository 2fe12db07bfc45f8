"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, transform


def as_column(col: Column | str | None) -> Column:
    """Convert a column name or expression to a Column. None becomes a null literal."""
    return F.col(col) if isinstance(col, str) else lit(col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
