"""Optional column filters that are skipped when their value is ``None``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def where_equal(df: DataFrame, **values: object) -> DataFrame:
    """Filter to rows whose columns equal the given values. ``None`` values are ignored."""
    for name, value in values.items():
        if value is not None:
            df = df.where(col(name) == value)
    return df


def where_at_least(df: DataFrame, **minimums: float | None) -> DataFrame:
    """Filter to rows whose columns are at least the given minimums. ``None`` values are ignored."""
    for name, minimum in minimums.items():
        if minimum is not None:
            df = df.where(col(name) >= minimum)
    return df
