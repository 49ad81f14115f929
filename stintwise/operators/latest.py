"""Deduplicate redelivered and corrected records, keeping the latest version of each.

Rows with the same key and version must be identical. Both operators deduplicate map-side, so a
record delivered millions of times is shuffled as at most one row per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, max_by, row_number, struct, when


def latest_rows(
    rows: DataFrame,
    key: Sequence[str],
    version: str = "fetched_at",
    where: Column | None = None,
) -> DataFrame:
    """Return the full row with the highest version for each key.

    Spark turns the filter on the row number into a limit per key on both sides of the shuffle.

    ``where`` keeps only the keys whose latest row matches it. A non-matching row can still
    supersede an older one, so it is sorted and shuffled too, but with its payload set to null.
    """
    if where is not None:
        payload = when(where, struct(*rows.drop(*key, version).columns))
        latest = latest_rows(
            rows.select(*key, version, payload.alias("_values")), key, version
        )
        filtered = latest.where("_values IS NOT NULL").select(
            *key, version, "_values.*"
        )
        return filtered.select(rows.columns)
    window = Window.partitionBy(*key).orderBy(desc(version))
    return (
        rows.withColumn("_age", row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def latest_numbers(
    rows: DataFrame, key: Sequence[str], version: str = "fetched_at"
) -> DataFrame:
    """Return the latest values for each key, without the version column.

    Faster than ``latest_rows`` for numeric and boolean columns: a hash aggregate avoids the sort.
    """
    value_cols = [name for name in rows.columns if name not in (*key, version)]
    return rows.groupBy(*key).agg(
        *(max_by(name, version).alias(name) for name in value_cols)
    )
