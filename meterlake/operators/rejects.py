"""Filters for accepted and rejected rows.

Validation sets a ``reject_reason`` instead of dropping rows, so every input row matches exactly one of these filters.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows with a null ``reject_reason`` and drop that column."""
    return df.filter(col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``reject_reason``."""
    return df.filter(col("reject_reason").isNotNull())
