"""Row keys, passthrough columns and row filtering shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

_PASSTHROUGH_PREFIX = "aside_"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a row key that handles duplicate or null ids and is stable across task retries.

    Rows with the same id and text share a key, and therefore always get the same result.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def passthrough_name(name: str) -> str:
    """Return the alias that ``alias_passthrough_columns`` gives a column."""
    return _PASSTHROUGH_PREFIX + name.encode().hex()


def alias_passthrough_columns(documents: DataFrame) -> list[Column]:
    """Alias all input columns so that they cannot collide with intermediate columns."""
    quoted_names = {
        name: "`" + name.replace("`", "``") + "`" for name in documents.columns
    }
    return [
        col(quoted_names[name]).alias(passthrough_name(name))
        for name in documents.columns
    ]


def restore_passthrough_columns(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the input columns and append ``added_columns``, replacing any of the same name."""
    aliases = (
        column for column in rows.columns if column.startswith(_PASSTHROUGH_PREFIX)
    )
    original_names = {
        column: bytes.fromhex(column.removeprefix(_PASSTHROUGH_PREFIX)).decode()
        for column in aliases
    }
    restored = (
        col(column).alias(name)
        for column, name in original_names.items()
        if name.lower() not in added_columns
    )
    return rows.select(*restored, *added_columns)


def filter_by_row_keys(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``row_key`` is in ``row_keys.row``, with all columns."""
    rows = documents.select(struct("*").alias("document"), row_key().alias("row"))
    tiebreaker = to_json(col("document").dropFields("text"))
    deduplicated = rows.groupBy("row").agg(
        min_by("document", tiebreaker).alias("document")
    )
    return deduplicated.join(
        row_keys.select("row").hint("merge"), "row", "left_semi"
    ).select("document.*")
