"""Read a legacy tracker's stint CSV files: one per game and team, unquoted, with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    when,
)

from stintwise import rules
from stintwise.functions.ids import SLOT_COLUMNS, concat_sorted_ids, array_to_slots
from stintwise.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from stintwise.sources.scratch import checkpointed

STINT_CSV_SCHEMA = build_schema(
    game_id=LONG,
    team_id=LONG,
    period=LONG,
    start_num=LONG,
    end_num=LONG,
    duration_secs=DOUBLE,
    **dict.fromkeys(SLOT_COLUMNS, LONG),
    lineup_hash=TEXT,
)

OK = "ok"
HEADER = "header"
BAD = "bad"
REPEAT = "repeat"

# Validation regex for each field type. Eighteen digits always fit in a 64-bit integer.
_FIELD_PATTERNS = {LONG: "[0-9]{1,18}", DOUBLE: r"-?[0-9]+(?:\.[0-9]+)?", TEXT: "[^,]*"}
_LINE_PATTERN = ",".join(_FIELD_PATTERNS[field.dataType] for field in STINT_CSV_SCHEMA)


def read_stint_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from stint files, adding ``line_id``, ``file_name`` and ``file_path``."""
    lines_df = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name"),
        F.col("_metadata.file_path"),
        F.col("value").alias("csv_line"),
    )
    # Checkpoint to keep the generated ids stable, since they are used as join keys downstream.
    return checkpointed(lines_df)


def parse_stint_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to every line and parse ``ok`` lines into typed stint columns.

    The other statuses are ``header``, ``bad`` (malformed or with a duplicate player) and ``repeat``
    (a duplicate of an earlier line in any file). Player ids are sorted and ``lineup_hash`` is
    recomputed because the files list players in arbitrary order.
    """
    line = F.col("csv_line")
    typed_cols = {
        field.name: get("fields", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(STINT_CSV_SCHEMA)
    }
    players = sort_array(array(*(typed_cols[name] for name in SLOT_COLUMNS)))
    stint_cols = {
        **typed_cols,
        **dict(zip(SLOT_COLUMNS, array_to_slots(F.col("players")), strict=True)),
        "lineup_hash": concat_sorted_ids(F.col("players")),
    }
    is_valid = line.rlike(rf"\A{_LINE_PATTERN}\z") & (
        size(array_distinct("players")) == rules.LINEUP_SIZE
    )
    status = (
        when(line.startswith("game_id,"), HEADER)
        .when(is_valid, when(F.col("is_first"), OK).otherwise(REPEAT))
        .otherwise(BAD)
    )
    # Deduplicate with an aggregate, then join back on the unique line id to avoid skew.
    first_occurrences_df = lines_df.groupBy(line).agg(F.min("line_id").alias("line_id"))
    return (
        lines_df.join(
            first_occurrences_df.select("line_id", lit(True).alias("is_first")),
            "line_id",
            "left",
        )
        .withColumn("fields", split(line, ","))
        .withColumn("players", players)
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *(
                when(F.col("status") == OK, col).alias(name)
                for name, col in stint_cols.items()
            ),
        )
    )


def accepted_stints(parsed_df: DataFrame) -> DataFrame:
    """Return the stint columns of lines with status ``ok``."""
    return parsed_df.where(F.col("status") == OK).select(STINT_CSV_SCHEMA.names)
