"""Import stint CSV files from a legacy tracker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, struct
from pyspark.sql.types import StructType

from stintwise.operators.running import with_preceding_aggregate
from stintwise.sources.schemas import FEED_SCHEMAS, INT, TEXT, build_schema
from stintwise.sources.scratch import checkpointed
from stintwise.sources.stint_csv import BAD, OK, STINT_CSV_SCHEMA, parse_stint_lines
from stintwise.sources.store import Store
from stintwise.sources.table import TableSpec

_LINE_SCHEMA = FEED_SCHEMAS["stint_csv_lines"]

IMPORTED_STINTS = TableSpec(
    "imported_stints", StructType([*STINT_CSV_SCHEMA, *_LINE_SCHEMA]), key=("csv_line",)
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    StructType(
        [*_LINE_SCHEMA, *build_schema(file_path=TEXT, text_digest=TEXT, occurrence=INT)]
    ),
    key=("file_path", "text_digest", "occurrence"),
)


def import_stint_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Store valid stints and quarantine invalid lines with their file name and raw text.

    Returns each line's id and status, plus the parsed stint columns for valid lines.
    """
    parsed = checkpointed(parse_stint_lines(lines))
    store.table(IMPORTED_STINTS).insert_absent(parsed.where(col("status") == OK))
    store.table(QUARANTINED_LINES).insert_absent(
        _add_line_key(parsed.where(col("status") == BAD))
    )
    return parsed.drop("file_name", "csv_line")


def _add_line_key(lines: DataFrame) -> DataFrame:
    """Add a composite key that, unlike the line id, is stable across imports.

    The key consists of the file path, a hash of the text, and that text's occurrence number within
    the file.
    """
    key_cols = {
        "file_path": col("file_path" if "file_path" in lines.columns else "file_name"),
        "text_digest": coalesce(sha2("csv_line", 256), lit("null")),
    }
    keyed_lines = lines.withColumns(key_cols).withColumn("identity", struct(*key_cols))
    with_counts = with_preceding_aggregate(
        keyed_lines, "earlier", F.sum, lit(1), key="identity", order="line_id"
    )
    return with_counts.withColumn("occurrence", expr("int(coalesce(earlier, 0) + 1)"))
